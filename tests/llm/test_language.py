"""Test rank-order language profiles against a reference implementation and check their held-out accuracy."""

import zlib
from collections import Counter

import pytest

from tests.llm.corpora import documents, generate_text, read_pandas_table
from tests.support import to_pandas, collect_sorted_tuples
from tickwright.llm import language, queries

PROFILE_SIZE = 25


def build_reference_profile(*texts):
    counts = Counter()
    for text in texts:
        for word in "".join(
            char if char.isalpha() else " " for char in (text or "").lower()
        ).split():
            padded = f" {word} "
            counts.update(
                padded[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(padded) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


def predict_reference_language(text, profiles):
    if not (doc_profile := build_reference_profile(text)):
        return "und", 0
    distances = {
        lang: sum(
            (
                abs(rank - lang_profile.index(ngram))
                if ngram in lang_profile
                else PROFILE_SIZE
            )
            for rank, ngram in enumerate(doc_profile)
        )
        for lang, lang_profile in sorted(profiles.items())
    }
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(
        1 - distances[best_lang] / (PROFILE_SIZE * len(doc_profile))
    )


def test_predictions_match_reference_out_of_place_distance(spark):
    alphabets = {"aa": "abcde", "bb": "cdeñé", "el": "αβγδ"}
    train_rows = [
        (doc_id, generate_text(doc_id, 40, letters), lang)
        for lang, letters in alphabets.items()
        for doc_id in (1, 2, 2)
    ]
    train_rows += [(None, None, "aa"), (7, "123", "digits"), (8, "zzz", None)]
    texts = [generate_text(9, 12, letters).upper() for letters in alphabets.values()]
    texts += [
        None,
        "",
        "12 ?!",
        "a",
        "𠀀 zzz",
        generate_text(3, 30, "abcde") + generate_text(4, 60_000, "αβγδ"),
    ]

    reference_profiles = {
        lang: build_reference_profile(
            *(text for _, text, doc_lang in train_rows if doc_lang == lang)
        )
        for lang in alphabets
    }
    trained_profiles = language.train_profiles(
        documents(spark, train_rows), PROFILE_SIZE
    )
    predictions_df = language.identify_language(
        documents(spark, [(None, texts[0]), *enumerate(texts)]), trained_profiles
    )
    assert trained_profiles.languages == list(alphabets)
    assert collect_sorted_tuples(predictions_df) == [
        (doc_id, *predict_reference_language(text, reference_profiles))
        for doc_id, text in [(None, texts[0]), *enumerate(texts)]
    ]


def test_empty_profiles_predict_undetermined(spark):
    empty_df = documents(spark, [])
    profiles = language.train_profiles(empty_df)
    assert language.identify_language(empty_df, profiles).isEmpty()
    assert collect_sorted_tuples(
        language.identify_language(documents(spark, [(1, "words")]), profiles)
    ) == [(1, "und", 0)]


def test_held_out_accuracy(spark, medium_tables):
    docs = read_pandas_table(medium_tables, "documents")
    predictions_pdf = to_pandas(
        queries.language_predictions(spark, medium_tables)
    ).merge(docs, validate="1:1")
    assert (
        len(predictions_pdf) == len(docs) and predictions_pdf.score.between(0, 1).all()
    )
    assert list(predictions_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions_pdf.doc_id
    ]
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() > 0.98
