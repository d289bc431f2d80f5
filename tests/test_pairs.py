"""Tests for aligning the time series of stock pairs in pages (blocks of time buckets)."""

import random
from itertools import combinations

from tests.support import (
    get_physical_plan,
    get_shuffle_keys,
    table,
    create_ticks_df,
    collect_sorted_tuples,
)
from tickwright.functions.times import DAY
from tickwright.operators.pairs import align_pairs, daily_correlation

PAIRS_SCHEMA = "stock_a string, stock_b string"


def test_aligns_lags_across_page_boundaries_without_shuffling_by_bucket(
    spark, as_if_large
):
    rng = random.Random(0)
    buckets = [*range(-520, -505), *range(-8, 8), *range(505, 520)]
    sizes = {"A": 25, "B": 40, "C": 15}
    values = {
        stock: {t: rng.random() for t in rng.sample(buckets, size)}
        for stock, size in sizes.items()
    }
    rows = [
        (stock, *point) for stock, points in values.items() for point in points.items()
    ]
    series_df = table(spark, "stock string, time_bucket bigint, change double", rows)
    aligned_df = align_pairs(
        table(spark, PAIRS_SCHEMA, combinations("ABCD", 2)),
        series_df,
        "change",
        max_lag=2,
    )
    assert not any("time_bucket" in keys for keys in get_shuffle_keys(aligned_df))
    assert collect_sorted_tuples(aligned_df) == sorted(
        (a, b, t, lag, x, values[b][t + lag])
        for a, b in combinations(values, 2)
        for t, x in values[a].items()
        for lag in range(-2, 3)
        if t + lag in values[b]
    )


def test_daily_correlation_shuffles_partial_aggregates_instead_of_joined_rows(
    spark, as_if_large
):
    slopes = {"A": [1, 1, 1], "B": [2, -1, 0]}
    rows = [
        (stock, 500 + slope * step, day * DAY - step * 300)
        for stock, daily_slopes in slopes.items()
        for day, slope in enumerate(daily_slopes)
        for step in range(250)
    ]
    daily_df = daily_correlation(
        create_ticks_df(spark, rows), table(spark, PAIRS_SCHEMA, [("A", "B")])
    )
    assert not any("time_bucket" in keys for keys in get_shuffle_keys(daily_df))
    actual = collect_sorted_tuples(
        daily_df, "trade_date", "rows_used", "correlation", "previous_correlation"
    )
    assert [row[1:] for row in actual] == [
        (250, 1, None),
        (250, -1, 1),
        (250, None, -1),
    ]


def test_daily_correlation_shuffles_once_after_partial_aggregation(spark, as_if_large):
    rows = [
        (stock, 500 + slope * step, step * 300)
        for stock, slope in (("A", 1), ("B", -2))
        for step in range(30)
    ]
    daily_df = daily_correlation(
        create_ticks_df(spark, rows[:-4]), table(spark, PAIRS_SCHEMA, [("A", "B")])
    )
    plan_after_partial_agg = get_physical_plan(daily_df).partition("partial_covar_pop")[
        0
    ]
    assert plan_after_partial_agg.count("Exchange") == 1
    assert collect_sorted_tuples(
        daily_df, "stock_a", "stock_b", "rows_used", "correlation"
    ) == [("A", "B", 22, -1)]
