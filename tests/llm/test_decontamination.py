"""Test fuzzy matching against a dynamic-programming edit distance reference. The benchmark items are synthetic."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples
from tickwright.llm import decontamination, queries


def reference_substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def folded(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def create_items_df(spark, rows):
    return with_conflicting_columns(table(spark, "item_id bigint, text string", rows))


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert decontamination.substring_distance(
        pattern, text
    ) == reference_substring_distance(pattern, text)


def test_finds_exactly_the_matches_within_max_edit_distance(spark):
    rng = random.Random(0)
    items = [(i, generate_text(i, 5 + i, "abc")) for i in range(5)]
    leaks = [
        apply_random_edits(item, n_edits, rng)
        for _, item in items
        for n_edits in range(9)
    ]
    rows = [
        (
            i,
            f"{generate_text(100 + i, i % 3, 'abc')} {leak} {generate_text(200 + i, i % 2)}",
        )
        for i, leak in enumerate(leaks)
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in rows
        for item_id, item in items
        if (distance := reference_substring_distance(item, folded(text)))
        <= len(item) // 10
    ]
    matches_df = decontamination.find_benchmark_matches(
        documents(spark, rows), create_items_df(spark, items), block_bytes=150
    )
    assert collect_sorted_tuples(matches_df) == expected
    assert len(items) < len(expected) < len(rows)


def test_short_items_require_exact_whole_word_match(spark):
    items = create_items_df(
        spark, [(1, "Who is Frob?"), (2, "弗罗国的首都在哪里？"), (3, "?!")]
    )
    leaks = [
        "who is frob",
        "Say: WHO is\nFrob, then?",
        "请问弗罗国的首都在哪里呢",
        "who is frobnia and who is frob",
    ]
    clean = [
        "who is frobnia",
        "sowho is frob",
        "who is frab",
        "弗罗国的首府在哪里",
        "?!",
    ]
    docs = documents(spark, enumerate([*leaks, *clean]))
    assert collect_sorted_tuples(
        decontamination.find_benchmark_matches(docs, items)
    ) == [(0, 1, 0), (1, 1, 0), (2, 2, 0), (3, 1, 0)]
    decontaminated_df = decontamination.drop_contaminated(docs, items)
    assert collect_sorted_tuples(decontaminated_df, "doc_id", "text") == list(
        enumerate(clean, len(leaks))
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    question = "What is the Capital of Frobnia, and why?"
    items = create_items_df(
        spark,
        [
            (2, question),
            (1, question),
            (3, None),
            (4, ""),
            (5, "the"),
            (None, generate_text(1, 9)),
        ],
    )
    leak = generate_text(2, 60_000) + " WHAT is the capital\nof frobnia -- and why"
    rows = [
        (1, leak),
        (1, leak),
        (1, "the end"),
        (2, None),
        (3, ""),
        (None, question),
        (4, generate_text(1, 9)),
    ]
    rows += [(1, "another end")]
    docs = documents(spark, rows)
    clean = (False, 0, None, None)
    contaminated = (True, 2, 1, 0)
    outcomes = [
        contaminated,
        contaminated,
        (True, 1, 5, 0),
        clean,
        clean,
        contaminated,
        (True, 1, None, 0),
        clean,
    ]
    expected = sort_rows(
        (doc_id, *outcome) for (doc_id, _), outcome in zip(rows, outcomes)
    )
    assert (
        collect_sorted_tuples(decontamination.flag_contaminated(docs, items))
        == expected
    )

    decontaminated_df = decontamination.drop_contaminated(docs, items)
    assert decontaminated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(decontaminated_df, "doc_id", "text") == [
        (1, "another end"),
        (2, None),
        (3, ""),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert decontamination.flag_contaminated(
        documents(spark, []), create_items_df(spark, [(1, generate_text(1, 9))])
    ).isEmpty()
    docs = documents(spark, [(1, "text")])
    assert collect_sorted_tuples(
        decontamination.flag_contaminated(docs, create_items_df(spark, [])),
        "contaminated",
    ) == [(False,)]


def test_query_flags_documents_containing_benchmark_items(spark, medium_tables):
    docs = read_pandas_table(medium_tables, "documents")
    items = read_pandas_table(medium_tables, "benchmark").text.map(folded)
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in zip(docs.doc_id, docs.text.map(folded))
    ]
    assert (
        collect_sorted_tuples(
            queries.benchmark_contamination(spark, medium_tables),
            "doc_id",
            "contaminated",
        )
        == expected
    )
