"""Streaming jobs that emit individual ticks, each exactly once."""

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.order import arrival_order
from tickwright.functions.signals import WITHIN_BANDS
from tickwright.functions.times import HOUR, period
from tickwright.operators import summaries
from tickwright.operators.alerts import arrival_alerts, breakout_alerts
from tickwright.operators.bands import price_with_bands
from tickwright.plans.background import background
from tickwright.plans.scratch import materialize
from tickwright.sources.messages import encode_ticks, with_partition
from tickwright.sources.results import ReportReader
from tickwright.sources.stores import AppendTable, UpsertTable, MergingTable
from tickwright.sources.topics import Topic
from tickwright.streaming.base import DEFAULT_SESSION, StreamJob


class AlertFeed:
    """A persisted feed of alerts: new highs and lows, anomalies, and breakouts from the folder's latest report.

    High, low and anomaly tracking resets with each `session`. If there is no report, only breakouts are skipped.
    The state (one summary per session and stock) is stored in a table, because grouped streaming state would send
    all of a hot stock's ticks through one task.
    """

    _KEYS = ("session", "stock")

    def __init__(self, spark: SparkSession, folder: str):
        schema = "session string, msg_partition int, msg_offset bigint, alert string, stock string, price double"
        self.alerts = AppendTable(spark, f"{folder}/alerts", schema)
        self.state = UpsertTable(
            spark,
            f"{folder}/alert_state",
            f"session string, {summaries.SCHEMA}",
            self._KEYS,
        )
        self._reports = ReportReader(spark, f"{folder}/report")

    def add(self, ticks: DataFrame, tag: str, new_report: Future | None = None) -> bool:
        """Emit alerts for the next batch of ticks in arrival order. Return False if this tag was just committed.

        The ticks are read several times, so materialize them first if they are expensive to compute. If a
        `new_report` is being published, only the breakout computation waits for it.
        """
        # The state is written last, so a retry starts from the same state until the tag is committed.
        if self.state.has(tag):
            return False
        previous_state = materialize(self.state.rows_for(ticks))
        batch_summaries = summaries.summarize(ticks, self._KEYS, arrival_order(ticks))
        with background(ticks.sparkSession) as submit:
            state_future = submit(
                materialize,
                summaries.merge_summaries(previous_state, batch_summaries, self._KEYS),
            )
            new_alerts = arrival_alerts(ticks, previous_state, keys=self._KEYS)
            if new_report:
                new_alerts = materialize(new_alerts)
                new_report.result()
            report = self._reports.read()
            if self._reports.version:
                new_alerts = new_alerts.unionByName(
                    breakout_alerts(ticks, report.section("bollinger"))
                )
            self.alerts.append(
                with_partition(new_alerts).withColumnRenamed("seq", "msg_offset"), tag
            )
        return self.state.add(state_future.result(), tag)


class Alerts(StreamJob):
    """Maintains the `AlertFeed` of a tick stream. Batches must be in arrival order."""

    def __init__(
        self, spark: SparkSession, folder: str, session: str = DEFAULT_SESSION
    ):
        super().__init__(spark, folder, session)
        self._feed = AlertFeed(spark, folder)
        self._session = session

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        if self._feed.state.has(tag):
            return False
        return self._feed.add(
            materialize(batch.withColumn("session", F.lit(self._session))), tag
        )

    def read(self) -> DataFrame:
        return self._feed.alerts.read()


class BandBreakoutsJob(StreamJob):
    """Appends ticks that fall outside fixed bands or whose stock has no bands."""

    def __init__(self, spark: SparkSession, folder: str, bands: DataFrame):
        super().__init__(spark, folder)
        self._bands = materialize(
            bands.select("stock", "lower_band", "middle_band", "upper_band")
        )
        schema = """
            msg_offset bigint, stock string, price double, lower_band double, upper_band double, signal string
        """
        self._feed = AppendTable(spark, f"{folder}/breakouts", schema)

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        breakouts = price_with_bands(batch, self._bands).filter(
            F.col("signal") != WITHIN_BANDS
        )
        return self._feed.append(breakouts.withColumnRenamed("seq", "msg_offset"), tag)

    def read(self) -> DataFrame:
        return self._feed.read()


class Dedupe(StreamJob):
    """Appends each distinct tick once, no matter how late its duplicates arrive.

    No Spark streaming state is used. Each batch is deduplicated and then anti-joined against the stored ticks in
    the affected hourly partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "stock string, ts timestamp, price double"
        self.table = MergingTable(
            spark, f"{folder}/distinct_ticks", schema, period("ts", HOUR)
        )

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        if self.table.has(tag):
            return False
        distinct_ticks = materialize(batch.select(self.table.columns).distinct())
        existing_ticks = self.table.read(
            self.table.touched_by(distinct_ticks), matching=distinct_ticks
        )
        return self.table.add(
            distinct_ticks.join(existing_ticks, self.table.columns, "left_anti"), tag
        )

    def read(self) -> DataFrame:
        return self.table.read()


class TickPublisherJob(StreamJob):
    """Publishes a tick stream to a topic in the feed's message format. A broker may receive a batch twice."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(spark, folder)
        self._topic = topic

    def transform(self, source: DataFrame) -> DataFrame:
        return encode_ticks(source)

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        self._topic.publish(batch, tag)
        return True

    def read(self) -> DataFrame:
        return self._topic.retained(self.spark)
