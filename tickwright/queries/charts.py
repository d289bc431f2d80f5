"""Queries that resample prices for charts."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.times import ts_us
from tickwright.operators import buckets, charts
from tickwright.operators.ticks import LEADERS, busiest_stocks
from tickwright.queries.inputs import history_ticks
from tickwright.sources.tables import read_table


def bucket_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per stock and five-second bucket."""
    return buckets.bucket_prices(history_ticks(spark, data_dir))


def price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the prices of the seven most active stocks into columns, one row per five-second bucket."""
    ticks = history_ticks(spark, data_dir)
    column_names = (f"price_{rank}" for rank in range(1, LEADERS + 1))
    return buckets.price_matrix(
        ticks, dict(zip_longest(column_names, busiest_stocks(ticks)))
    )


def filled_bucket_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all stocks to a common five-minute grid, forward-filling missing prices."""
    return buckets.filled_bucket_prices(history_ticks(spark, data_dir))


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open, high, low and close (OHLC) bars per minute, hour and day."""
    return buckets.price_bars(history_ticks(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each stock's history to at most 400 points, preserving peaks and troughs."""
    return charts.downsample(history_ticks(spark, data_dir)).select(
        "seq", "stock", "slice_no", ts_us(), "price"
    )


def request_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock's price and running statistics as of each chart request."""
    return charts.stats_as_of(
        read_table(spark, data_dir, "chart_requests"), history_ticks(spark, data_dir)
    )


def request_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks over the trailing five-minute window of each chart request."""
    requests = read_table(spark, data_dir, "chart_requests")
    return charts.trailing_window_stats(requests, history_ticks(spark, data_dir))
