"""Test per-source targets, the splitting tree and the sampled training mix."""

from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, generate_text, read_pandas_table
from tests.support import settings, to_pandas
from tickwright.llm import mixing, queries


def test_capped_source_shortfall_is_redistributed():
    assert mixing.compute_source_targets(
        [10, 40, 100, 0, 7], [3, 3, 1, 5, 0], Fraction(150), 2
    ) == [20, 80, 50, 0, 0]
    assert mixing.compute_source_targets([10, 10], [1, 2], Fraction(15), 2) == [5, 10]
    assert mixing.compute_source_targets([10, 10], [1, 2], Fraction(99), 2) == [20, 20]


def test_samples_follow_hypergeometric_distribution_at_any_size():
    rng, trials = np.random.default_rng(0), 6000
    sample_counts = Counter(
        tuple(mixing.sample_hypergeometric(rng, np.array([3, 0, 2, 4]), 4))
        for _ in range(trials)
    )
    for (a, empty_group_draws, b, c), count in sample_counts.items():
        assert (empty_group_draws, a + b + c) == (0, 4)
        assert count / trials == pytest.approx(
            comb(3, a) * comb(2, b) * comb(4, c) / comb(9, 4), abs=0.02
        )
    assert (
        mixing.sample_hypergeometric(
            rng, np.array([3 * 10**10, 10**10]), 2 * 10**10
        ).sum()
        == 2 * 10**10
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_permute_indices_returns_key_dependent_permutation(size):
    indices = np.arange(size)
    permutations = [
        mixing.permute_indices(
            indices, np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(indices) for permutation in permutations)
    assert size < 17 or list(permutations[0]) != list(permutations[1])


def test_shards_are_balanced_disjoint_and_meet_quotas_exactly():
    sizes = np.array([1005, 0, 3, 4000, 500])
    quotas = np.array([2010, 0, 5, 1234, 0])
    tree = mixing.SplittingTree(sizes, quotas, block_words=10, shard_blocks=50, seed=1)
    blocks_pdf = pa.Table.from_batches(map(tree.draw, range(tree.shards))).to_pandas()
    assert blocks_pdf.groupby("source_no").words.sum().to_dict() == {
        0: 2010,
        2: 5,
        3: 1234,
    }
    assert not blocks_pdf.duplicated(["source_no", "epoch", "block"]).any()
    assert tree.shards == 7 and np.ptp(blocks_pdf.groupby("shard").size()) <= 1
    for _, shard in blocks_pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        assert 0.4 < (shard.source_no == 0).mean() < 0.85


def test_materialized_mix_meets_per_source_word_targets(spark):
    rows = [
        (1, " one\ttwo  three\n", None, None),
        (None, generate_text(1, 25), None, "a"),
        (3, generate_text(2, 60_000), None, "b"),
    ]
    rows += [
        (4, None, None, "a"),
        (5, "", None, "empty"),
        (6, "unweighted", None, "c"),
        rows[1],
    ]
    docs = documents(spark, rows)
    total_words = 3 + 25 + 60_000 + 1

    def build_mix():
        plan = mixing.plan_mix(
            docs,
            {None: 1, "a": 1, "b": 1, "empty": 1},
            0.25,
            block_words=20,
            shard_blocks=100,
        )
        return to_pandas(mixing.materialize_mix(docs, plan))

    chunks_pdf = build_mix()
    assert (
        chunks_pdf.groupby("shard").position.is_monotonic_increasing.all()
        and chunks_pdf.shard.nunique() == 8
    )
    assert chunks_pdf.fillna({"source": "-"}).groupby(
        "source"
    ).n_words.sum().to_dict() == {
        "-": 6,
        "a": 50,
        "b": round(total_words / 4) - 56,
    }
    words_by_source = {source: text.split() for _, text, _, source in rows[:3]}
    for chunk in chunks_pdf.itertuples():
        assert (
            chunk.text.split()
            == words_by_source[chunk.source][
                chunk.first_word : chunk.first_word + chunk.n_words
            ]
        )
    assert not chunks_pdf.duplicated(["source", "epoch", "first_word"]).any() and set(
        chunks_pdf["size"]
    ) == {"extra"}

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_pdf = build_mix()
    sort_keys = ["shard", "position"]
    assert rerun_pdf.sort_values(sort_keys, ignore_index=True).equals(
        chunks_pdf.sort_values(sort_keys, ignore_index=True)
    )


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    plan = queries.plan_standard_mix(empty_df)
    assert plan.documents.isEmpty() and mixing.materialize_mix(empty_df, plan).isEmpty()


def test_query_matches_iteratively_redistributed_targets(spark, medium_tables):
    docs = read_pandas_table(medium_tables, "documents").set_index("doc_id")
    word_counts = docs.text.str.count(r"[^\x20\x09-\x0D]+")
    source_sizes = word_counts.groupby(docs.source).sum()
    weights = np.resize([3.0, 1.0, 2.0], len(source_sizes))
    is_capped = np.zeros(len(source_sizes), bool)
    for _ in source_sizes:
        remaining_budget = 1.5 * source_sizes.sum() - 2 * source_sizes[is_capped].sum()
        targets = np.where(
            is_capped,
            2 * source_sizes,
            remaining_budget * weights / weights[~is_capped].sum(),
        )
        is_capped |= targets > 2 * source_sizes

    result_pdf = (
        to_pandas(queries.source_mix(spark, medium_tables))
        .set_index("doc_id")
        .sort_index()
    )
    source_stats = result_pdf.groupby("source").agg(
        {"source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (
        list(result_pdf["size"]) == list(word_counts)
        and result_pdf.taken.between(0, 2 * word_counts).all()
    )
    assert list(source_stats.source_size) == list(source_sizes) and is_capped.any()
    assert list(source_stats.target) == pytest.approx(targets) and list(
        source_stats.taken
    ) == pytest.approx(targets, abs=0.5)
