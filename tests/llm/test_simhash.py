"""Tests for SimHash fingerprints, ball hashing and connected components against brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import documents, sort_rows, generate_text, read_pandas_table
from tests.support import table, collect_sorted_tuples
from tickwright.llm import queries, simhash
from tickwright.llm.components import connected_components

UINT64_MASK = 2**64 - 1


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count() <= radius
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (expected_hash,) = spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()
    assert collect_sorted_tuples(
        simhash.compute_fingerprints(documents(spark, [(1, " ONE\ttwo\nThree ")]))
    ) == [(1, expected_hash)]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_ball_hashing_matches_brute_force_components_within_hamming_radius(
    spark, radius
):
    rng, fingerprints = random.Random(radius), set()
    for centre in [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(300))]:
        for _ in range(rng.choice([1, 1, 1, 6])):
            fingerprints |= {
                centre,
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))),
            }
    fingerprints = {to_signed_int64(value): value for value in fingerprints}
    edges = collect_sorted_tuples(
        simhash.link_similar_fingerprints(
            table(spark, "fingerprint bigint", zip(fingerprints)), radius
        )
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_connected_components_converges_iteratively_on_chain_star_and_self_loops(spark):
    chain = random.Random(0).sample(range(-12, 12), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((100, leaf) for leaf in range(90, 120)),
        (7, 7),
        (200, 200),
        (300, 301),
    ] * 2
    components_df = connected_components(
        table(spark, "a bigint, b bigint", edges), edges_at_once=3
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_assigns_components_to_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \v\f"),
        (4, "É a\xa0b"),
        (5, "é a\xa0b"),
        (None, "two words"),
        (None, "é A\xa0b"),
    ]
    rows += [
        (7, long_text),
        (6, long_text + " more"),
        (8, "tie of four words"),
        (8, "tie of four words"),
    ]
    components = [1, 1, 1, 4, 5, None, 5, 6, 6, 8, 8]
    docs = documents(spark, rows)
    expected = [
        (doc_id, to_signed_int64(fingerprint(text)), component)
        for (doc_id, text), component in zip(rows, components)
    ]
    assert collect_sorted_tuples(simhash.near_duplicates(docs)) == sort_rows(expected)

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "extra") for doc_id in (None, 1, 4, 5, 6, 8)
    ]


def test_keeps_one_row_per_component_with_duplicate_ids_and_skew(spark, as_if_large):
    frequent_text = generate_text(1, 30)
    other_text = generate_text(2, 30)
    null_id_text = generate_text(3, 30)
    long_text = generate_text(4, 60_000)
    rows = [
        *((doc_id, frequent_text) for doc_id in range(40)),
        (0, other_text),
        (None, null_id_text),
        (None, null_id_text),
        (None, frequent_text),
    ]
    rows += [(7, long_text), (7, f"{long_text} more")]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    expected = [
        (0, frequent_text),
        (0, other_text),
        (None, null_id_text),
        (7, long_text),
    ]
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "left(text, 50)"
    ) == sort_rows((doc_id, text[:50]) for doc_id, text in expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()


def test_simhash_components_query_matches_brute_force(spark, small_tables):
    docs = read_pandas_table(small_tables, "documents")
    fingerprints = dict(zip(docs.doc_id, map(fingerprint, docs.text)))
    components = reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        collect_sorted_tuples(queries.simhash_components(spark, small_tables))
        == expected
    )
    assert len(set(components.values())) < len(docs)
