"""Test quality rules and tokenizer fertility. The low-quality texts are synthetic."""

import math
import re
from collections import Counter

import pytest
import sentencepiece

from tests.llm.corpora import documents, generate_text, read_pandas_table
from tests.support import to_pandas, collect_sorted_tuples
from tickwright.llm import fertility, queries
from tickwright.llm.vocabularies import Vocabulary, load_bpe_tokenizer

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
FERTILITY_COLUMNS = (
    "n_tokens",
    "chars_per_token",
    "fallback_share",
    "token_entropy",
    "script",
)


@pytest.fixture(scope="module")
def pieces():
    return Vocabulary.load("piece_bpe_32k.model")


def base_figures(text):
    text = text or ""
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_dup_lines = sum(
        bool(re.search(word_pattern, line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_base_rules_handle_edge_cases_and_threshold_boundaries(spark, pieces):
    repeated_passage = generate_text(0, 15)
    texts = [
        None,
        "",
        " \n \n ",
        generate_text(1, 19),
        generate_text(1, 20),
        "é😀\xa0#<|>\v$",
        "a\n\na\na \r\n\n",
        "x " * 8,
        "x " * 9,
    ]
    texts += [
        f"{repeated_passage} {generate_text(2, n_filler_words)} {repeated_passage}"
        for n_filler_words in (69, 70, 60_000)
    ]
    rows = [(None, texts[4]), *enumerate(texts), (len(texts) - 1, texts[-1])]
    quality_df = fertility.evaluate_quality(documents(spark, rows), pieces)
    expected = [(doc_id, *base_figures(text)) for doc_id, text in rows]
    assert collect_sorted_tuples(
        quality_df, "doc_id", *BASE_COLUMNS, "kept", "band"
    ) == [(*row, not row[-1], None) for row in expected]
    assert [row[-1] for row in expected[-4:-2]] == [True, False]


def test_fertility_metrics_match_tokenizer_output(spark, pieces):
    text = "the cat saw the 𓀀 and the cat ran"
    processor = sentencepiece.SentencePieceProcessor(model_proto=pieces.content)
    byte_bpe_vocab = Vocabulary.load("byte_bpe_50k.tiktoken")
    tokens_by_vocab = {
        pieces: processor.encode(text),
        byte_bpe_vocab: load_bpe_tokenizer(byte_bpe_vocab.content).encode(f" {text}"),
    }
    for vocabulary, tokens in tokens_by_vocab.items():
        n_tokens = len(tokens)
        entropy = -sum(
            n / n_tokens * math.log2(n / n_tokens) for n in Counter(tokens).values()
        ) / math.log2(n_tokens)
        expected = (
            n_tokens,
            len(text.replace(" ", "")) / n_tokens,
            4 / n_tokens,
            pytest.approx(entropy),
            "LATIN",
        )
        metrics_df = fertility.compute_text_metrics(
            documents(spark, [(1, text), (2, None)]), vocabulary
        )
        assert collect_sorted_tuples(metrics_df, *FERTILITY_COLUMNS) == [
            (0, None, None, None, None),
            expected,
        ]


def test_bands_are_computed_per_language_or_script(spark, pieces):
    runes = "ᚠᚢᚦᚨᚱᚲᚷᚹᚺᚾ"
    rows = [(i, generate_text(i, 60), "xx") for i in range(40)] + [
        (i, generate_text(i, 60, runes), "ru") for i in range(40, 80)
    ]
    rows += [
        (100, generate_text(100, 60, runes), "xx"),
        (101, generate_text(101, 60, runes), None),
        (102, generate_text(102, 60), "rare"),
    ]
    rows += [
        (103, generate_text(103, 60).replace(" ", " | | | "), "xx"),
        (104, generate_text(104, 60, "αβγδ"), None),
    ]
    quality_pdf = (
        to_pandas(fertility.evaluate_quality(documents(spark, rows), pieces))
        .set_index("doc_id")
        .sort_index()
    )
    assert list(quality_pdf.index[~quality_pdf.kept]) == [100, 103]
    assert list(quality_pdf.band.loc[100:]) == [
        "lang:xx",
        "script:RUNIC",
        "script:LATIN",
        "lang:xx",
        None,
    ]
    assert (
        "fallback_share" in quality_pdf.outside[100]
        and "token_entropy" in quality_pdf.outside[103]
    )


def test_empty_input_returns_no_rows(spark, pieces):
    assert fertility.evaluate_quality(documents(spark, []), pieces).isEmpty()


def test_query_matches_reference_counts_and_keeps_high_quality_documents(
    spark, medium_tables
):
    quality_pdf = to_pandas(
        queries.fertility_verdicts(spark, medium_tables)
    ).sort_values("doc_id")
    docs = read_pandas_table(medium_tables, "documents")
    assert list(quality_pdf[list(BASE_COLUMNS)].itertuples(index=False)) == list(
        map(base_figures, docs.text)
    )
    assert not quality_pdf.kept[quality_pdf.base_failed].any()
    labelled_pdf = quality_pdf[~quality_pdf.base_failed].merge(
        read_pandas_table(medium_tables, "labels")
    )
    assert labelled_pdf.kept[labelled_pdf.quality == 1].mean() > 0.98
    assert labelled_pdf.kept[labelled_pdf.quality == 0].mean() < 0.3
