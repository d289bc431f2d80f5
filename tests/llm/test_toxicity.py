"""Tests for the positive-unlabelled (PU) toxicity classifier. The toxic words are made up for the tests."""

import zlib

import numpy as np
import pytest

from tests.llm.corpora import documents, generate_text, read_pandas_table
from tests.support import table, to_pandas, collect_sorted_tuples
from tickwright.llm import queries, toxicity

TOXIC_WORDS = ["grobnak", "zurfling", "quibberwump"]


def create_doc_ids_df(spark, doc_ids):
    return table(spark, "doc_id bigint", zip(doc_ids))


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus where every fourth text is toxic, but only a third of those are labelled positive."""
    rows = [
        (
            doc_id,
            generate_text(doc_id, 30, "abc")
            + (f" {TOXIC_WORDS[doc_id // 12 % 3]}" if doc_id % 4 == 0 else ""),
        )
        for doc_id in range(600)
    ]
    rows += [(None, "no id"), (600, None), (601, ""), rows[0]]
    return toxicity.train_toxicity(
        documents(spark, rows),
        create_doc_ids_df(spark, [None, 600, 999, *range(0, 600, 12)]),
        prior=0.25,
    )


def test_detects_toxic_words_despite_unlabelled_positives(spark, model):
    long_text = generate_text(1000, 60_000, "abc")
    rows = [
        (1, "GROBNAK!"),
        (2, f"{long_text} (zurfling)"),
        (3, long_text),
        (4, None),
        (5, ""),
        (None, "abc"),
        (1, "GROBNAK!"),
    ]
    scores = collect_sorted_tuples(
        toxicity.score_toxicity(documents(spark, rows), model)
    )
    assert [(doc_id, score >= 0.5) for doc_id, score in scores] == [
        (doc_id, doc_id in (1, 2)) for doc_id in (None, 1, 1, 2, 3, 4, 5)
    ]
    assert all(0 <= score <= 1 for _, score in scores)


def test_flags_repeated_word_in_any_inflection_but_not_single_occurrence(spark):
    endings = [
        "grobnak grobnaks",
        "grobnaks grobnaks",
        "grobnak grobnak",
        "grobnak",
        "grobnaks",
        "",
        "",
        "",
    ]
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 30)} {endings[doc_id % 8]}")
            for doc_id in range(800)
        ],
    )
    model = toxicity.train_toxicity(
        docs,
        create_doc_ids_df(spark, [doc_id for doc_id in range(400) if doc_id % 8 < 3]),
        prior=3 / 8,
    )
    eval_docs = documents(
        spark,
        [(1, "one grobnak"), (2, "grobnak, grobnak"), (3, "grobnakish and grobnaking")],
    )
    assert collect_sorted_tuples(toxicity.drop_toxic(eval_docs, model), "doc_id") == [
        (1,)
    ]


def test_training_collects_only_selected_features(spark, monkeypatch):
    docs = documents(
        spark,
        [
            (
                doc_id,
                generate_text(doc_id, 500) + (" grobnak" if doc_id % 4 == 0 else ""),
            )
            for doc_id in range(200)
        ],
    )
    collected_tables = []
    original_to_arrow = type(docs).toArrow

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs), "toArrow", to_arrow_spy)
    model = toxicity.train_toxicity(
        docs, create_doc_ids_df(spark, range(0, 200, 4)), prior=0.25
    )
    assert sum(arrow_table.nbytes for arrow_table in collected_tables) < 50_000
    assert collect_sorted_tuples(toxicity.drop_toxic(docs, model), "doc_id") == [
        (doc_id,) for doc_id in range(200) if doc_id % 4
    ]


def test_drop_toxic_preserves_all_columns_of_non_toxic_rows(spark, model):
    docs = documents(spark, [(1, "you quibberwump"), (2, "abc"), (None, None)])
    non_toxic_df = toxicity.drop_toxic(docs, model)
    assert non_toxic_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(non_toxic_df, "doc_id", "score") == [
        (None, "extra"),
        (2, "extra"),
    ]


def test_applies_non_negative_correction_to_non_toxic_class_risk():
    """Each positive has a feature absent from the unlabelled set, so an unbiased risk estimate would diverge."""
    positive = toxicity._Examples(20, 20, np.arange(20), np.arange(20))
    unlabelled = toxicity._Examples(100, 20, np.empty(0, int), np.empty(0, int))
    weights, bias = toxicity._minimise_risk(positive, unlabelled, prior=0.3)
    assert np.logaddexp(0, bias) - 0.3 * np.logaddexp(0, weights + bias).mean() > -0.1


def test_score_equals_prior_with_empty_training_set(spark):
    empty_df = documents(spark, [])
    model = toxicity.train_toxicity(empty_df, create_doc_ids_df(spark, []), prior=0.2)
    assert toxicity.score_toxicity(empty_df, model).isEmpty()
    assert collect_sorted_tuples(
        toxicity.score_toxicity(documents(spark, [(1, "grobnak")]), model)
    ) == [(1, pytest.approx(0.2))]


def test_held_out_accuracy(spark, large_tables):
    scored = to_pandas(queries.toxicity_scores(spark, large_tables))
    assert sorted(scored.doc_id) == sorted(
        read_pandas_table(large_tables, "documents").doc_id
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.5)).all()
    held_out = scored[scored.held_out].merge(read_pandas_table(large_tables, "labels"))
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02
