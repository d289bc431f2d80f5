"""Tests for suffix arrays and repeated substring removal against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, sort_rows, generate_text, read_pandas_table
from tests.support import collect_sorted_tuples
from tickwright.llm import queries, repeats
from tickwright.llm.induced_sorting import permuted_lcp, suffix_array
from tickwright.llm.repeats import remove_repeats, find_repeated_spans
from tickwright.llm.texts import CHUNK_BYTES


def brute_force_repeats(texts, length):
    """Yield the repeated spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[offset : offset + length]
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if substring_counts[data[offset : offset + length]] > 1:
                repeat_mask[offset : offset + length] = b"\1" * length
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeated
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def count_repeated_passage_bytes(texts, num_words):
    """Count the bytes of each text covered by a passage of `num_words` words that occurs more than once."""
    passages_by_doc = []
    for data in ((text or "").encode() for text in texts):
        word_matches = list(re.finditer(rb"\S+", data))
        passages_by_doc.append(
            [
                (first.start(), data[first.start() : last.end()])
                for first, last in zip(word_matches, word_matches[num_words - 1 :])
            ]
        )
    passage_counts = Counter(
        passage for passages in passages_by_doc for _, passage in passages
    )
    return [
        len(
            {
                start + i
                for start, passage in passages
                if passage_counts[passage] > 1
                for i in range(len(passage))
            }
        )
        for passages in passages_by_doc
    ]


def assert_suffix_array_and_lcp(data):
    expected_suffixes = sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = suffix_array(data)
    assert suffixes.tolist() == expected_suffixes
    expected_lcp = dict.fromkeys(range(len(data)), 0)
    expected_lcp |= {
        current: len(os.path.commonprefix([data[current:], data[previous:]]))
        for previous, current in pairwise(expected_suffixes)
    }
    assert permuted_lcp(data, suffixes).tolist() == list(expected_lcp.values())


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab", b"aab"])).map(b"".join)
    | st.binary()
)
def test_suffix_array_on_short_strings(data):
    assert_suffix_array_and_lcp(data)


@pytest.mark.parametrize(
    "data",
    [
        b"a" * 700,
        b"ab" * 400,
        random.Random(0).randbytes(9000),
        (generate_text(1, 900) + generate_text(1, 60) * 2).encode(),
    ],
    ids=["run", "period", "noise", "prose with repeats"],
)
def test_suffix_array_on_long_strings_scanned_in_batches(data):
    assert_suffix_array_and_lcp(data)


def test_suffix_array_recursion_with_alphabet_exceeding_uint16():
    data = random.Random(0).randbytes(250_000) + b"shared passage" * 2
    assert suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda start: data[start : start + 40]
    )


def test_spans_match_brute_force_on_edge_cases_and_frequent_anchors(spark):
    length, passage = 50, generate_text(0, 30)
    texts = [
        None,
        "",
        "short",
        "short",
        "z" * 49,
        "y" * 50,
        "x" * 51,
        "ab" * 200,
        "é€😀" * 30,
    ]
    texts += [
        f"{generate_text(seed, seed % 7)}<{passage[: 45 + seed]}>{generate_text(-seed - 100, 9)}"
        for seed in range(1, 40)
    ]
    texts += [
        passage[:100] + "1",
        "2" + passage[100:],
        generate_text(50, 20) + generate_text(51, 5) + generate_text(50, 20),
    ]
    long_text = generate_text(60, CHUNK_BYTES // 6)
    texts += [long_text, long_text[CHUNK_BYTES - 70 : CHUNK_BYTES + 70]]
    rows = [
        *enumerate(texts),
        (None, generate_text(70, 20)),
        (None, passage),
        (1, generate_text(71, 20)),
        *[(99, generate_text(72, 20))] * 2,
    ]

    actual = collect_sorted_tuples(
        find_repeated_spans(documents(spark, rows), length, crowd=2),
        "doc_id",
        "n_bytes",
        "spans",
        "kept",
    )
    expected_repeats = brute_force_repeats([text for _, text in rows], length)
    assert actual == sort_rows(
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(rows, expected_repeats)
    )


def test_remove_repeats_preserves_valid_utf8_and_all_columns(spark):
    passage = generate_text(0, 10)
    rows = [
        (1, f"aé{passage}éb"),
        (2, f"c©{passage}èd"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "left alone"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = remove_repeats(docs, length=20)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(1, "ab"), (2, "cd"), (4, None), (5, ""), (6, "left alone")]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "spans") == [
        (*row, "extra") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_spans(documents(spark, [])).isEmpty()


def test_repeated_substrings_query_matches_brute_force(spark, small_tables):
    docs = read_pandas_table(small_tables, "documents")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, text, (spans, remaining_bytes) in zip(
            docs.doc_id, docs.text, brute_force_repeats(docs.text, 400)
        )
    ]
    expected_with_passages = [
        (*row, passage_bytes, passage_bytes > 0)
        for row, passage_bytes in zip(
            expected, count_repeated_passage_bytes(docs.text, 51)
        )
    ]
    assert (
        collect_sorted_tuples(queries.repeated_substrings(spark, small_tables))
        == expected_with_passages
    )
    assert any(removed_bytes for _, _, removed_bytes, _, _ in expected)


def test_removes_frequent_passage_with_salted_joins(spark, as_if_large):
    passage = generate_text(1, 40)
    unique_texts = {doc_id: generate_text(100 + doc_id, 20) for doc_id in range(30)}
    rows = [
        (doc_id, f"{text}{chr(48 + doc_id)}{passage}" if doc_id % 3 else text)
        for doc_id, text in unique_texts.items()
    ]
    deduplicated_df = remove_repeats(documents(spark, rows), length=60)
    expected = [
        (doc_id, text + chr(48 + doc_id) if doc_id % 3 else text)
        for doc_id, text in unique_texts.items()
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected


def test_query_reports_repeats_over_fifty_words_below_removal_threshold(spark, folder):
    passage = generate_text(1, 51)
    fifty_word_passage = generate_text(2, 50)
    texts = [
        f"{generate_text(10 + i, 60)} {shared_passage} {generate_text(20 + i, 60)}"
        for i, shared_passage in enumerate([passage, fifty_word_passage] * 2)
    ]
    documents(spark, enumerate([*texts, None])).write.parquet(
        f"{folder}/documents.parquet"
    )
    result_df = queries.repeated_substrings(spark, folder).drop(
        "n_bytes", "n_spans", "kept_sha256"
    )
    assert collect_sorted_tuples(result_df) == [
        (doc_id, 0, len(passage) * (doc_id in (0, 2)), doc_id in (0, 2))
        for doc_id in range(5)
    ]


def test_periodic_text_produces_no_more_intermediate_rows_than_prose(
    spark, monkeypatch
):
    row_counts, original_settle = [], repeats.settle

    def settle_spy(df):
        stored = original_settle(df)
        row_counts.append(stored.rows.count())
        return stored

    monkeypatch.setattr(repeats, "settle", settle_spy)
    assert collect_sorted_tuples(
        find_repeated_spans(documents(spark, [(1, "la di " * 5000)])), "spans"
    ) == [([(0, 30_000)],)]
    assert max(row_counts) < 30_000 / 150


def test_periodic_texts_and_frequent_passages_match_brute_force(spark):
    rng = random.Random(0)
    shared_passage = generate_text(1, 9)
    texts = [
        f"{generate_text(i, 3)} {(generate_text(-i, 1 + i % 3) + ' ') * (i // 3)}{generate_text(i + 100, 3)}"
        for i in range(3, 90)
    ]
    texts += [
        " ".join(rng.choices(["é", "b", "c\n", shared_passage], [9, 9, 1, 1], k=30))
        for _ in range(40)
    ]
    docs = documents(spark, enumerate(texts))
    actual = collect_sorted_tuples(
        find_repeated_spans(docs, 30, crowd=2, words=7), "doc_id", "spans", "passages"
    )
    assert [spans for _, spans, _ in actual] == [
        spans for spans, _ in brute_force_repeats(texts, 30)
    ]
    assert [
        sum(stop - start for start, stop in passages) for _, _, passages in actual
    ] == count_repeated_passage_bytes(texts, 7)
