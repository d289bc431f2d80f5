"""Tests for tick statistics over the trailing window of each chart request."""

import random
from statistics import mean

import pytest

from tests.support import (
    MICROS_PER_SECOND,
    START_EPOCH_SECONDS,
    with_scan_counter,
    table,
    create_ticks_df,
    collect_sorted_tuples,
)
from tickwright.operators.charts import trailing_window_stats
from tickwright.plans.scratch import materialize


def test_overlapping_windows_match_brute_force_in_at_most_three_scans(
    spark, as_if_large
):
    rng = random.Random(0)
    tick_rows = [
        (rng.choice("AAAB"), rng.randrange(1, 99), rng.randrange(60))
        for _ in range(300)
    ]
    request_specs = [
        (request_id, rng.choice("ABC"), rng.randrange(-5, 80))
        for request_id in range(40)
    ]
    request_rows = [
        (request_id, stock, (START_EPOCH_SECONDS + seconds) * MICROS_PER_SECOND)
        for request_id, stock, seconds in request_specs
    ]
    requests = table(
        spark, "request_id bigint, stock string, requested_at timestamp", request_rows
    )

    def compute_expected_stats(stock, window_end):
        prices = [
            price
            for tick_stock, price, seconds in sorted(tick_rows, key=lambda row: row[2])
            if tick_stock == stock and 0 <= window_end - seconds < 10
        ]
        stats = (
            (
                prices[0],
                prices[-1],
                min(prices),
                max(prices),
                pytest.approx(mean(prices)),
            )
            if prices
            else [None] * 5
        )
        return len(prices), *stats

    ticks, get_scan_count = with_scan_counter(
        materialize(create_ticks_df(spark, tick_rows))
    )
    actual = collect_sorted_tuples(trailing_window_stats(requests, ticks, seconds=10))
    assert actual == [
        (request_id, stock, *compute_expected_stats(stock, seconds))
        for request_id, stock, seconds in request_specs
    ]
    assert get_scan_count() <= 3
