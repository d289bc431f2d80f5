"""Streaming jobs that maintain one row per stock and upsert only the stocks changed by each batch."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions import moments
from tickwright.functions.order import arrival_order
from tickwright.operators import summaries
from tickwright.operators.forecast import line_moments, with_forecast
from tickwright.operators.ticks import recent_ticks
from tickwright.operators.trend import with_trend
from tickwright.plans.scratch import cached
from tickwright.sources.messages import decode_ticks
from tickwright.sources.stores import AppendTable, UpsertTable
from tickwright.streaming.base import StreamJob


class StatefulTracker(StreamJob):
    """Base class for jobs that store each stock's result alongside the `state` column used to update it."""

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: str):
        super().__init__(spark, folder)
        self._table = UpsertTable(spark, f"{folder}/{name}", schema, ["stock"])

    @abstractmethod
    def advance(self, previous_state: DataFrame, ticks: DataFrame) -> DataFrame:
        """Return updated rows for the stocks in `ticks`, given the `stock` and `state` of their previous rows."""

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        if self._table.has(tag):
            return False
        with cached(batch):
            return self._table.add(
                self.advance(
                    self._table.rows_for(batch).select("stock", "state"), batch
                ),
                tag,
            )

    def read(self) -> DataFrame:
        return self._table.read().drop("state")


class RecentTrend(StatefulTracker):
    """Tracks each stock's slope trend. The state holds its latest ticks, with late ticks inserted by event time."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = """
            stock string, recent_ticks bigint, slope double, trend string, last_price double,
            state array<struct<ts: timestamp, seq: bigint, price: double>>
        """
        super().__init__(spark, folder, "trends", schema)

    def advance(self, previous_state: DataFrame, ticks: DataFrame) -> DataFrame:
        previous_ticks = previous_state.select("stock", F.inline("state"))
        recent = recent_ticks(
            ticks.select(previous_ticks.columns).unionByName(previous_ticks)
        )
        last_price = F.expr("element_at(recent, -1).price")
        return (
            with_trend(recent)
            .withColumn("last_price", last_price)
            .withColumnRenamed("recent", "state")
        )


class Forecast(StatefulTracker):
    """Forecasts each stock's price by ridge regression on arrival position. Batches must be in offset order."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"""
            stock string, data_points bigint, model_status string, predicted_next double, rmse double,
            state {moments.LINE_SCHEMA}
        """
        super().__init__(spark, folder, "forecasts", schema)

    def advance(self, previous_state: DataFrame, ticks: DataFrame) -> DataFrame:
        joined = line_moments(ticks, order=arrival_order(ticks)).join(
            previous_state, "stock", "left"
        )
        merged_moments = joined.select(
            "stock", moments.merge_moments("state", "line", line=True).alias("line")
        )
        return with_forecast(merged_moments, horizon=1).withColumnRenamed(
            "line", "state"
        )


class SeededStatistics(StreamJob):
    """Maintains per-stock statistics, seeded from the tick history and updated from a message stream.

    Messages with a broker timestamp at or before the history's latest tick are assumed to be in the history. Spark's
    streaming state holds a per-stock summary of the rest, and each updated summary is merged with the stock's seed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seed = AppendTable(
            spark, f"{folder}/seed", f"{summaries.SCHEMA}, newest_us bigint"
        )
        schema = f"{summaries.SCHEMA}, change_kind string"
        self._table = UpsertTable(spark, f"{folder}/statistics", schema, ["stock"])

    def seed(self, ticks: DataFrame) -> None:
        """Populate the table from the history, unless it already has rows."""
        if self._table.is_new():
            max_ts_us = F.unix_micros(F.max("ts")).alias("newest_us")
            self._seed.append(summaries.summarize(ticks, extra=[max_ts_us]), "seed")
            self._table.add(
                self._seed.read().withColumn("change_kind", F.lit("UNCHANGED")), "seed"
            )

    def transform(self, source: DataFrame) -> DataFrame:
        (cutoff_us,) = self._seed.read().agg(F.max("newest_us")).first()
        if cutoff_us is not None:
            source = source.filter(f"broker_ts > timestamp_micros({cutoff_us})")
        return summaries.summarize(decode_ticks(source), order=arrival_order(source))

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        merged = summaries.merge_summaries(
            self._seed.read(), batch.withColumn("streamed", F.col("moments.n"))
        )
        change_kind = F.expr("if(moments.n > streamed, 'UPDATED', 'INSERTED')")
        return self._table.add(merged.withColumn("change_kind", change_kind), tag)

    def read(self) -> DataFrame:
        stat_cols = (
            "total_ticks",
            "avg_price",
            "volatility",
            "min_price",
            "max_price",
            "current_price",
        )
        return summaries.finalize_stats(self._table.read()).select(
            "stock", *stat_cols, "change_kind"
        )
