"""Streaming jobs that aggregate ticks over event-time windows.

There is no watermark: a tick updates its windows no matter how late it arrives. No Spark streaming state is used.
Each batch is aggregated independently and merged into only the affected hourly partitions of the stored table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.functions import moments
from tickwright.functions.numeric import round_half_up
from tickwright.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, period
from tickwright.operators.buckets import BUCKET_SECONDS
from tickwright.sources.stores import MergingTable
from tickwright.streaming.base import StreamJob

_WINDOW_SCHEMA = f"""
    stock string, start_us bigint, moments {moments.SCHEMA}, low double, high double,
    first_us bigint, last_us bigint
"""


class WindowedJob(StreamJob):
    """Maintains each stock's price moments, min and max in windows of `seconds` that start every `slide` seconds."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, seconds: int, slide: int
    ):
        super().__init__(spark, folder)
        self.seconds = seconds
        hour_partition = period(F.timestamp_micros("start_us"), HOUR)
        self.table = MergingTable(
            spark, f"{folder}/{name}", _WINDOW_SCHEMA, hour_partition, _merge_windows
        )
        self._slide = slide

    def windows(self, ticks: DataFrame) -> DataFrame:
        """Compute partial aggregates per stock and window, ready to merge into the table."""
        window = F.window("ts", f"{self.seconds} seconds", f"{self._slide} seconds")
        return (
            ticks.withColumn("window", window)
            .groupBy("stock", F.unix_micros("window.start").alias("start_us"))
            .agg(
                moments.of("price").alias("moments"),
                F.min("price").alias("low"),
                F.max("price").alias("high"),
                F.unix_micros(F.min("ts")).alias("first_us"),
                F.unix_micros(F.max("ts")).alias("last_us"),
            )
        )

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        return self.table.add(self.windows(batch), tag)


def _merge_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("stock", "start_us").agg(
        moments.aggregate_moments("moments").alias("moments"),
        *(F.min(name).alias(name) for name in ("low", "first_us")),
        *(F.max(name).alias(name) for name in ("high", "last_us")),
    )


class BucketPrices(WindowedJob):
    """Computes the tick count and the unrounded mean, min and max price per stock and time bucket."""

    def __init__(self, spark: SparkSession, folder: str, seconds: int = BUCKET_SECONDS):
        super().__init__(spark, folder, "buckets", seconds, seconds)

    def read(self) -> DataFrame:
        return self.as_buckets(self.table.read())

    def as_buckets(self, windows: DataFrame) -> DataFrame:
        """Convert rows of the window table to the schema that `read` returns."""
        return windows.select(
            "stock",
            F.expr(f"start_us div {self.seconds * MICROS_PER_SECOND} AS time_bucket"),
            F.col("moments.n").alias("tick_count"),
            moments.mean("moments").alias("avg_price"),
            F.col("low").alias("min_price"),
            F.col("high").alias("max_price"),
        )


class SlidingStats(WindowedJob):
    """Computes the rounded mean, volatility, min and max price per stock over sliding windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seconds: int = 15 * MINUTE,
        slide: int = 5 * MINUTE,
    ):
        super().__init__(spark, folder, "spans", seconds, slide)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "stock",
            F.col("start_us").alias("span_start_us"),
            F.col("moments.n").alias("tick_count"),
            moments.rounded_mean("moments").alias("avg_price"),
            moments.rounded_std("moments").alias("volatility"),
            round_half_up("low").alias("min_price"),
            round_half_up("high").alias("max_price"),
        )


class ActivitySpells(WindowedJob):
    """Computes each stock's session windows, which close after more than `gap` seconds of inactivity.

    The job stores tumbling windows of `gap` seconds. All ticks in one window belong to the same session, so sessions
    are built on read by merging adjacent windows. A late tick that bridges two sessions updates only its own window.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = 30 * MINUTE):
        super().__init__(spark, folder, "activity", gap, gap)

    def read(self) -> DataFrame:
        stock_window = Window.partitionBy("stock").orderBy("start_us")
        inactivity_us = F.col("first_us") - F.lag("last_us").over(stock_window)
        return (
            self.table.read()
            .withColumn(
                "spell",
                F.count_if(inactivity_us > self.seconds * MICROS_PER_SECOND).over(
                    stock_window
                ),
            )
            .groupBy("stock", "spell")
            .agg(
                F.min("first_us").alias("start_ts_us"),
                F.max("last_us").alias("end_ts_us"),
                F.sum("moments.n").alias("tick_count"),
                F.min("low").alias("min_price"),
                F.max("high").alias("max_price"),
            )
            .drop("spell")
        )
