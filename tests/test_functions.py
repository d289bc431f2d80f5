"""Tests for column expressions on boundary values and edge cases."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from tests.support import (
    MICROS_PER_SECOND,
    collect_by_stock,
    table,
    create_ticks_from_prices,
)
from tickwright.functions import signals, times
from tickwright.functions.numeric import (
    is_finite,
    round_half_up,
    rounded_ratio,
    safe_round,
)
from tickwright.functions.order import first_by, last_by
from tickwright.operators.live import live_stats
from tickwright.operators.summaries import running_stats

NAN, INF = float("nan"), float("inf")


def apply(spark, expression, values, data_type="double"):
    return [
        row[0]
        for row in table(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def decimal_round(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.0001"), ROUND_HALF_UP))


def test_rounding_matches_decimal_at_and_near_ties(spark):
    rng = random.Random(1)
    midpoints = [
        Decimal(rng.randrange(-(10**digits), 10**digits) * 10 + 5) / 10**5
        for digits in [2, 6, 10] * 300
    ]
    values = [
        midpoint + Decimal(offset) / 10**6
        for midpoint in midpoints
        for offset in (-1, 0, 1)
    ]
    assert apply(spark, round_half_up("x"), map(float, values)) == [
        decimal_round(value) for value in values
    ]


def test_rounding_matches_decimal_across_magnitudes(spark):
    mantissas = (
        "1",
        "3",
        "-1.00005",
        "4.9999",
        "5",
        "9.8765432105",
        "-7.0000000000049",
    )
    values = [
        float(f"{mantissa}e{exponent}")
        for mantissa in mantissas
        for exponent in range(-9, 301)
    ]
    with localcontext(prec=400):
        assert apply(spark, round_half_up("x"), values) == [
            decimal_round(Decimal(repr(value))) for value in values
        ]


def test_mean_of_constant_price_is_exact_at_large_magnitudes(spark):
    prices = [3e10, 1e12, 1e20 / 3, 1e303, -1.7e308]
    stats = collect_by_stock(
        live_stats(
            create_ticks_from_prices(
                spark, {str(price): [price] * 7 for price in prices}
            )
        )
    )
    assert [
        (row.avg_price, row.volatility, row.trend)
        for row in map(stats.get, map(str, prices))
    ] == [(price, 0, "SIDEWAYS") for price in prices]


def test_rounding_does_not_return_negative_zero(spark):
    assert str(apply(spark, round_half_up("x"), [-0.00001])) == "[0.0]"


def test_ratio_rounds_ties_away_from_zero(spark):
    pairs = [
        (Decimal(n) / 10**4, Decimal(d))
        for n in range(-301, 301)
        for d in ("2", "0.4", "0.08", "1.2")
    ]
    operands_df = table(
        spark, "n double, d double", [map(float, pair) for pair in pairs]
    )
    actual = [row[0] for row in operands_df.select(rounded_ratio("n", "d")).collect()]
    assert actual == [decimal_round(n / d) for n, d in pairs]


def test_mean_and_stddev_round_ties_away_from_zero(spark):
    base_prices = [
        Decimal(base_price) for base_price in ("0.5312", "-17.03", "98.76", "4321.09")
    ]
    prices = {f"mean {p}": [p] * 7 + [p + Decimal("0.01")] for p in base_prices}
    prices |= {f"std {p}": [p] * 3 + [p + Decimal("0.0003")] for p in base_prices}
    ticks_df = create_ticks_from_prices(
        spark, {stock: map(float, series) for stock, series in prices.items()}
    )
    stats = collect_by_stock(running_stats(ticks_df.repartition(5)))
    for base_price in base_prices:
        assert stats[f"mean {base_price}"].avg_price == decimal_round(
            base_price + Decimal("0.00125")
        )
        assert stats[f"std {base_price}"].volatility == 0.0002


def test_handles_nulls_non_finite_values_and_non_positive_denominators(spark):
    assert apply(spark, safe_round("x"), [None, NAN, 1.23456]) == [0.0, 0.0, 1.2346]
    assert apply(spark, is_finite("x"), [NAN, INF, -INF, 1e308]) == [
        False,
        False,
        False,
        True,
    ]
    assert apply(spark, signals.coeff_variation(F.lit(1.0), "x"), [0.0, -4.0, 4.0]) == [
        0.0,
        0.0,
        25.0,
    ]
    assert apply(spark, signals.pct_change("x", F.lit(5.0)), [0.0, -4.0, 4.0]) == [
        0.0,
        0.0,
        25.0,
    ]


def test_thresholds_are_exclusive(spark):
    trends = ["DOWNTREND", "SIDEWAYS", "SIDEWAYS", "UPTREND"]
    assert (
        apply(spark, signals.momentum_trend("x"), [-1.0001, -1.0, 1.0, 1.0001])
        == trends
    )
    assert (
        apply(spark, signals.slope_trend("x"), [-0.050001, -0.05, 0.05, 0.050001])
        == trends
    )
    assert apply(spark, signals.is_anomaly("x"), [-2.0001, -2.0, 2.0, 2.0001]) == [
        True,
        False,
        False,
        True,
    ]


def test_correlation_labels(spark):
    labels = F.concat_ws(" ", *signals.correlation_labels("x").values())
    assert apply(spark, labels, [0.70001, 0.7, -0.41, 0.4, 0.0, None]) == [
        "STRONG POSITIVE",
        "MODERATE POSITIVE",
        "MODERATE NEGATIVE",
        "WEAK POSITIVE",
        "WEAK NEGATIVE",
        "WEAK NEGATIVE",
    ]


def test_time_bucket_truncates_and_period_floors(spark):
    timestamps = [
        -5 * MICROS_PER_SECOND,
        -1,
        0,
        5 * MICROS_PER_SECOND - 1,
        5 * MICROS_PER_SECOND,
    ]
    assert apply(spark, times.time_bucket("x", 5), timestamps, "timestamp") == [
        -1,
        0,
        0,
        0,
        1,
    ]
    assert apply(spark, times.period("x", 5), timestamps, "timestamp") == [
        -1,
        -1,
        0,
        0,
        1,
    ]


def test_trade_dates_are_utc(spark):
    dates = apply(
        spark,
        times.trade_date("x"),
        [-1, times.DAY * MICROS_PER_SECOND - 1],
        "timestamp",
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1)]


def test_timestamps_and_durations_round_half_up(spark):
    assert apply(
        spark, times.ts_us(times.history_time("x")), [149, 150], "timestamp"
    ) == [100, 200]
    elapsed = times.elapsed_seconds(F.timestamp_micros(F.lit(0)), "x")
    assert apply(
        spark,
        elapsed,
        [1_499_999, 1_500_000, -9 * MICROS_PER_SECOND, None],
        "timestamp",
    ) == [1, 2, 0, 0]


def test_tick_ordering_handles_extreme_sequence_numbers(spark):
    year_9999 = 253_402_300_799 * MICROS_PER_SECOND
    rows = [
        (year_9999, -(2**63), "last"),
        (year_9999 - 1, 2**63 - 1, "middle"),
        (year_9999 - 1, -1, "first"),
    ]
    first_last_df = table(spark, "ts timestamp, seq bigint, name string", rows).agg(
        first_by("name"), last_by("name")
    )
    assert tuple(first_last_df.first()) == ("first", "last")
