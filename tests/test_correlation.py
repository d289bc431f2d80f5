"""Tests for watchlist correlations and the graph algorithms built on them."""

import random
import statistics
from itertools import combinations, pairwise

import pytest

from tests.support import (
    run_duckdb_query,
    get_shuffle_keys,
    table,
    create_ticks_df,
    create_ticks_from_prices,
    collect_sorted_tuples,
)
from tickwright import schemas
from tickwright.operators.correlation import correlate, correlate_all, min_bucket_widths
from tickwright.operators.network import maximum_spanning_forest, correlation_groups
from tickwright.operators.pairs import watched_pairs
from tickwright.plans.joins import TARGETS_PER_TILE
from tickwright.queries.correlations import correlation_backbone

PRICES = {
    "A": [1, 2, 3, 4, 5],
    "B": [10, 8, 6, 4, 2],
    "C": [3, 1, 2, 5, 4],
    "FLAT": [7] * 5,
}
LABEL_COLUMNS = ("pair", "correlation", "strength", "direction")


def as_market(spark, prices):
    return correlate_all(create_ticks_from_prices(spark, prices, step=5))


def as_watchlist(spark, prices):
    watchlists_df = table(
        spark,
        schemas.WATCHLISTS,
        [(1, stock) for stock in [*prices, "A", "SILENT", None]],
    )
    return correlate(
        create_ticks_from_prices(spark, {**prices, "UNWATCHED": [1]}, step=5),
        watchlists_df,
    )


def kruskal(edges):
    """Compute a reference maximum spanning forest with Kruskal's algorithm, weighted by absolute correlation."""
    components, forest = {}, []
    for a, b, correlation in sorted(
        edges, key=lambda edge: (-abs(edge[2]), edge[0], edge[1])
    ):
        if b not in components.setdefault(a, {a}):
            merged = components[a] | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
            forest.append((a, b, correlation))
    return sorted(forest)


@pytest.mark.parametrize("run", [as_market, as_watchlist])
def test_computes_pairwise_correlations_and_labels(spark, run, at_any_size):
    result = run(spark, PRICES)
    assert collect_sorted_tuples(result.status, "status", "rows_used") == [
        ("computed", 5)
    ]
    assert collect_sorted_tuples(result.pairs, *LABEL_COLUMNS) == [
        ("A↔B", -1, "STRONG", "NEGATIVE"),
        ("A↔C", 0.6, "MODERATE", "POSITIVE"),
        ("A↔FLAT", None, "WEAK", "NEGATIVE"),
        ("B↔C", -0.6, "MODERATE", "NEGATIVE"),
        ("B↔FLAT", None, "WEAK", "NEGATIVE"),
        ("C↔FLAT", None, "WEAK", "NEGATIVE"),
    ]


@pytest.mark.parametrize("run", [as_market, as_watchlist])
@pytest.mark.parametrize(
    ("prices", "status"),
    [
        ({**PRICES, "SPARSE": [2, 1, 3, 1]}, "insufficient_overlap"),
        ({"A": PRICES["A"]}, None),
    ],
)
def test_insufficient_overlap_or_single_stock_returns_no_pairs(
    spark, run, prices, status
):
    result = run(spark, prices)
    assert collect_sorted_tuples(result.status, "status") == [(status,)]
    assert result.pairs.isEmpty()


def test_list_spanning_multiple_tiles_yields_each_pair_once(spark):
    stocks = [f"S{i:03d}" for i in range(2 * TARGETS_PER_TILE + 1)]
    pairs_df = as_market(spark, dict.fromkeys(stocks, PRICES["C"])).pairs
    assert collect_sorted_tuples(pairs_df, "stock_a", "stock_b", "rows_used") == [
        (*pair, 5) for pair in combinations(stocks, 2)
    ]
    watchlists_df = table(spark, schemas.WATCHLISTS, [(1, stock) for stock in stocks])
    assert collect_sorted_tuples(watched_pairs(watchlists_df)) == list(
        combinations(stocks, 2)
    )


def test_overlapping_watchlists_align_independently_without_shuffling_by_bucket(spark):
    rng = random.Random(3)
    watchlists = {1: "AB", 2: "ABC"}
    prices = {
        stock: {bucket: rng.randrange(1, 99) for bucket in rng.sample(range(200), 150)}
        for stock in "ABC"
    }
    ticks_df = create_ticks_df(
        spark,
        [
            (stock, price, 5 * bucket)
            for stock, series in prices.items()
            for bucket, price in series.items()
        ],
    )
    watchlists_df = table(
        spark,
        schemas.WATCHLISTS,
        [
            (watchlist_id, stock)
            for watchlist_id, stocks in watchlists.items()
            for stock in stocks
        ],
    )
    expected = []
    for watchlist_id, stocks in watchlists.items():
        common_buckets = [
            bucket
            for bucket in range(200)
            if all(bucket in prices[stock] for stock in stocks)
        ]
        for pair in combinations(stocks, 2):
            r = statistics.correlation(
                *(
                    [prices[stock][bucket] for bucket in common_buckets]
                    for stock in pair
                )
            )
            expected.append((watchlist_id, *pair, len(common_buckets), round(r, 4)))
    pairs_df = correlate(ticks_df, watchlists_df).pairs
    assert not any("time_bucket" in keys for keys in get_shuffle_keys(pairs_df))
    assert (
        collect_sorted_tuples(
            pairs_df, "watchlist_id", "stock_a", "stock_b", "rows_used", "correlation"
        )
        == expected
    )


def test_partition_count_scales_with_bitmap_count(spark, monkeypatch):
    monkeypatch.setattr(
        "tickwright.operators.correlation.WORDS_PER_TASK", 20, raising=False
    )
    watchlists_df = table(spark, schemas.WATCHLISTS, [(1, "A"), (1, "B")])
    partition_counts = []
    for size in (50, 100):
        rows = [
            (stock, 1, 1200 * i + delay)
            for i in range(size)
            for stock, delay in (("A", 0), ("B", 5))
        ]
        widths_df = min_bucket_widths(
            create_ticks_df(spark, rows), watchlists_df, widths=(5, 10)
        )
        partition_counts.append(
            max(int(keys[-1]) for keys in get_shuffle_keys(widths_df) if "word" in keys)
        )
        assert collect_sorted_tuples(widths_df, "width_seconds", "rows_used") == [
            (10, size)
        ]
    assert partition_counts == [10, 20]


def test_finds_connected_components_of_long_chains_and_stars(spark):
    shuffled_chain = random.Random(5).sample([f"C{i:03d}" for i in range(150)], 150)
    sorted_chain = [f"O{i:03d}" for i in range(100)]
    spokes = [f"H{i:03d}" for i in range(50)]
    edges = [
        *pairwise(shuffled_chain),
        *pairwise(sorted_chain),
        *((spoke, "HUB") for spoke in spokes),
    ]
    rows = [(*sorted(edge), 0.9) for edge in edges] + [
        ("ALONE", "HUB", 0.7),
        ("C000", "HUB", -0.9),
    ]
    stocks_df = table(
        spark,
        "stock string",
        [
            (stock,)
            for stock in [*shuffled_chain, *sorted_chain, *spokes, "HUB", "ALONE"]
        ],
    )
    groups_df = correlation_groups(
        stocks_df, table(spark, "stock_a string, stock_b string, r double", rows)
    )
    sizes = collect_sorted_tuples(
        groups_df.groupBy("group_stock", "group_size").count()
    )
    assert sizes == [
        ("ALONE", 1, 1),
        ("C000", 150, 150),
        ("H000", 51, 51),
        ("O000", 100, 100),
    ]


def test_spanning_forest_matches_kruskal_with_tied_weights(spark):
    rng = random.Random(11)
    pairs = rng.sample(list(combinations([f"S{i:03d}" for i in range(120)], 2)), 200)
    edges = [(*pair, rng.choice([-0.9, -0.5, 0.0, 0.5, 0.9])) for pair in pairs]
    assert collect_sorted_tuples(
        maximum_spanning_forest(
            table(spark, "stock_a string, stock_b string, correlation double", edges)
        )
    ) == kruskal(edges)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_correlation_backbone_matches_kruskal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = run_duckdb_query(
        data_dir, "SELECT stock_a, stock_b, round(r, 4) FROM change_links"
    )
    assert len(edges) > 10
    assert collect_sorted_tuples(correlation_backbone(spark, data_dir)) == kruskal(
        edges.itertuples(index=False)
    )
