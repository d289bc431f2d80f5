"""Tests for the core analyses on short price series with hand-computed expected values."""

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_stock,
    get_physical_plan,
    settings,
    create_ticks_df,
    create_ticks_from_prices,
    collect_sorted_tuples,
)
from tickwright.functions.order import ARRIVAL_ORDER
from tickwright.operators.alerts import alerts
from tickwright.operators.bands import bollinger
from tickwright.operators.buckets import price_matrix
from tickwright.operators.descriptive import describe, quantiles
from tickwright.operators.forecast import forecast
from tickwright.operators.live import kpis, live_stats
from tickwright.operators.movers import top_movers
from tickwright.operators.summaries import summarize
from tickwright.operators.ticks import filter_by_symbols
from tickwright.operators.trend import trend
from tickwright.queries.inputs import history_ticks

PRICE_SERIES = {
    "RAMP": range(100, 110),
    "SPIKE": [100] * 9 + [110],
    "DIP": [100] * 9 + [90],
    "FLAT": [50] * 10,
    "ONE": [75],
    "FOUR": [10, 20, 30, 40],
    "FIVE": [10, 20, 30, 40, 50],
    "EDGE": [99, 100, 101],
    "BAND": [99, 99, 100, 100, 100, 100, 102],
    "TURN": [10] * 10 + list(range(200, 180, -1)),
    "NEG": [-1, -2, -3, -4, -5],
}


@pytest.fixture(scope="module")
def ticks(spark):
    return create_ticks_from_prices(spark, PRICE_SERIES).repartition(4)


def assert_stock_metrics(result_df, columns, expected):
    rows_by_stock = collect_by_stock(result_df)
    assert {
        stock: tuple(rows_by_stock[stock][name] for name in columns.split())
        for stock in expected
    } == expected


def test_live_stats(ticks):
    expected = {
        "RAMP": (104.5, 3.0277, 2.8973, 1.4863, False, 4.5, "UPTREND"),
        "SPIKE": (101, 3.1623, 3.131, 2.846, True, 9, "UPTREND"),
        "DIP": (99, 3.1623, 3.1942, -2.846, True, -9, "DOWNTREND"),
        "FLAT": (50, 0, 0, 0, False, 0, "SIDEWAYS"),
        "ONE": (75, 0, 0, 0, False, 0, "SIDEWAYS"),
        "EDGE": (100, 1, 1, 1, False, 1, "SIDEWAYS"),
        "BAND": (100, 1, 1, 2, False, 2, "UPTREND"),
        "TURN": (130.3333, 86.6755, 66.503, 0.5846, False, 50.6667, "UPTREND"),
        "NEG": (-3, 1.5811, 0, -1.2649, False, -2, "DOWNTREND"),
    }
    assert_stock_metrics(
        live_stats(ticks),
        "avg_price volatility coeff_variation z_score is_anomaly momentum trend",
        expected,
    )


def test_current_price_uses_specified_ordering(spark):
    ticks = create_ticks_df(
        spark, [("TIE", 10, 0), ("TIE", 5, 0), ("LATE", 10, 20), ("LATE", 30, 10)]
    )
    assert collect_sorted_tuples(live_stats(ticks), "stock", "current_price") == [
        ("LATE", 10),
        ("TIE", 5),
    ]
    assert collect_sorted_tuples(
        live_stats(ticks, order=ARRIVAL_ORDER), "stock", "current_price"
    ) == [("LATE", 30), ("TIE", 5)]


def test_bollinger(ticks):
    expected = {
        "RAMP": (98.4446, 110.5554, "WITHIN_BANDS"),
        "SPIKE": (94.6754, 107.3246, "BREAKOUT_UP"),
        "DIP": (92.6754, 105.3246, "BREAKOUT_DOWN"),
        "ONE": (75, 75, "WITHIN_BANDS"),
        "BAND": (98, 102, "WITHIN_BANDS"),
        "NEG": (-6.1622, 0.1622, "WITHIN_BANDS"),
    }
    assert_stock_metrics(bollinger(ticks), "lower_band upper_band signal", expected)
    assert_stock_metrics(
        bollinger(ticks, k=1), "band_width signal", {"BAND": (2, "BREAKOUT_UP")}
    )


def test_constant_prices_of_any_magnitude_trigger_no_signals(spark):
    ticks = create_ticks_from_prices(
        spark,
        {str(price): [price] * 12 for price in (1e-9, 0.1, 1 / 3, 98765.43, 1e12)},
    )
    assert set(collect_sorted_tuples(bollinger(ticks), "band_width", "signal")) == {
        (0, "WITHIN_BANDS")
    }
    assert set(collect_sorted_tuples(forecast(ticks), "r2", "rmse")) == {(None, 0)}
    assert alerts(ticks).isEmpty()


def test_constant_prices_have_zero_variance_after_merging_partial_aggregates(spark):
    ticks = create_ticks_from_prices(
        spark, {str(cents): [cents / 100] * 47 for cents in range(101, 9999, 97)}
    ).repartition(7)
    assert set(
        collect_sorted_tuples(describe(ticks), "std", "skewness", "kurtosis")
    ) == {(0, 0, 0)}
    assert set(collect_sorted_tuples(summarize(ticks), "moments.m2")) == {(0,)}


def test_describe(ticks):
    expected = {
        "RAMP": (0, -1.2242, 102, 104, 107, 109, 9),
        "SPIKE": (2.6667, 5.1111, 100, 100, 100, 110, 10),
        "DIP": (-2.6667, 5.1111, 100, 100, 100, 100, 10),
        "FLAT": (0, 0, 50, 50, 50, 50, 0),
        "ONE": (0, 0, 75, 75, 75, 75, 0),
        "FOUR": (0, -1.36, 10, 20, 30, 40, 30),
        "TURN": (-0.6974, -1.5, 10, 185, 193, 199, 190),
    }
    assert_stock_metrics(
        describe(ticks), "skewness kurtosis p25 p50 p75 p95 price_range", expected
    )
    assert_same_rows(quantiles(ticks), quantiles(ticks, exact=True))


def test_trend(ticks):
    expected = {
        "RAMP": ("UPTREND", 1, 10, 100, 109, 9),
        "DIP": ("DOWNTREND", -0.545455, 10, 100, 90, -10),
        "FLAT": ("SIDEWAYS", 0, 10, 50, 50, 0),
        "FOUR": ("SIDEWAYS", 0, 4, None, None, None),
        "FIVE": ("UPTREND", 10, 5, 10, 50, 400),
        "TURN": ("DOWNTREND", -1, 20, 200, 181, -9.5),
        "NEG": ("DOWNTREND", -1, 5, -1, -5, 0),
    }
    assert_stock_metrics(
        trend(ticks),
        "trend slope recent_ticks first_price last_price pct_change",
        expected,
    )


def test_forecast(ticks, at_any_size):
    expected = {
        "RAMP": ([109.9809, 110.9774, 111.974, 112.9705, 113.967], 1, 0.01, "trained"),
        "SPIKE": (
            [103.99, 104.5337, 105.0773, 105.621, 106.1646],
            0.2727,
            2.5584,
            "trained",
        ),
        "FLAT": ([50] * 5, None, 0, "trained"),
        "TURN": (
            [250.2158, 257.9502, 265.6845, 273.4189, 281.1532],
            0.6172,
            52.7223,
            "trained",
        ),
        "FIVE": ([], 0, 0, "insufficient_data"),
    }
    assert_stock_metrics(forecast(ticks), "predictions r2 rmse model_status", expected)


def test_alerts(ticks, at_any_size):
    grouped_alerts = alerts(
        filter_by_symbols(ticks, ["RAMP", "SPIKE", "DIP", "FLAT", "ONE", "TURN"])
    ).groupBy("stock", "alert")
    assert collect_sorted_tuples(grouped_alerts.count()) == [
        ("DIP", "ANOMALY", 1),
        ("DIP", "BREAKOUT_DOWN", 1),
        ("DIP", "SESSION_LOW", 1),
        ("RAMP", "SESSION_HIGH", 9),
        ("SPIKE", "ANOMALY", 1),
        ("SPIKE", "BREAKOUT_UP", 1),
        ("SPIKE", "SESSION_HIGH", 1),
        ("TURN", "ANOMALY", 2),
        ("TURN", "SESSION_HIGH", 1),
    ]


def test_kpis_and_top_movers(ticks):
    snapshot = live_stats(filter_by_symbols(ticks, ["RAMP", "SPIKE", "DIP", "FLAT"]))
    assert collect_sorted_tuples(kpis(snapshot)) == [(40, 4, 2)]
    assert collect_sorted_tuples(top_movers(snapshot), "mover_rank", "stock") == [
        (1, "DIP"),
        (2, "SPIKE"),
        (3, "RAMP"),
    ]
    assert collect_sorted_tuples(
        top_movers(snapshot, k=2, absolute=False), "mover_rank", "stock"
    ) == [(1, "SPIKE"), (2, "RAMP")]


def test_price_matrix_handles_special_characters_in_stock_names(spark):
    ticks = create_ticks_df(
        spark,
        [("A.B", 1, 0), ("A.B", 3, 1), ("`C`", 7, 2), ("A.B", 5, 5), ("OTHER", 9, 10)],
    )
    matrix = price_matrix(ticks, ["A.B", "`C`"])
    assert matrix.columns == ["time_bucket", "A.B", "`C`", "is_complete"]
    assert [row[1:] for row in collect_sorted_tuples(matrix)] == [
        (2, 7, True),
        (5, None, False),
    ]


def test_predicate_pushdown_and_column_pruning(spark, small_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            live_stats(
                filter_by_symbols(history_ticks(spark, small_tables), ["A", "B"])
            )
        )
    assert "In(stock, [A,B])" in plan.partition("PushedFilters")[2]
    assert plan.count("Exchange") == 1
    assert "SortAggregate" not in plan
    assert (
        "seq"
        not in get_physical_plan(
            describe(history_ticks(spark, small_tables))
        ).partition("ReadSchema")[2]
    )
