"""End-to-end market pipeline driven by broker timestamps, so replaying the topic reproduces the live results."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.functions.times import trade_date
from tickwright.jobs.report import ReportJob
from tickwright.operators.live import with_signals
from tickwright.operators.summaries import finalize_stats
from tickwright.plans.background import background
from tickwright.plans.joins import interval_join
from tickwright.plans.scratch import materialize
from tickwright.sources.messages import (
    select_valid_ticks,
    parse_messages,
    select_rejected_messages,
    with_partition,
)
from tickwright.sources.results import write_snapshot
from tickwright.sources.stores import AppendTable, VersionedStore
from tickwright.streaming.base import StreamJob
from tickwright.streaming.feeds import AlertFeed
from tickwright.streaming.live import MAX_RETAINED_SNAPSHOTS


class SessionMarket(StreamJob):
    """Builds the history, snapshot, daily report and a single alert feed from messages ordered by `broker_ts`.

    Each of the `sessions` processes the messages the broker received while it was active and raises its own alerts.
    The history stores each message once, at its original price, however many sessions processed it. At the start of
    each UTC date, a report on the history is stored and its bands are used to detect that date's breakouts. The
    snapshot reflects the most recently started session.
    """

    def __init__(self, spark: SparkSession, folder: str, sessions: DataFrame):
        super().__init__(spark, folder)
        self.history = AppendTable(
            spark, f"{folder}/ticks", f"{schemas.TICKS}, msg_partition int, day date"
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/rejected_messages", schemas.REJECTED_MESSAGES
        )
        self.report = ReportJob(spark, folder)
        self._feed = AlertFeed(spark, folder)
        self._snapshots = VersionedStore(
            spark, f"{folder}/snapshot", keep=MAX_RETAINED_SNAPSHOTS
        )
        self._sessions = materialize(
            sessions.withColumn("session", F.col("session_id").cast("string"))
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return parse_messages(with_partition(source))

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        parsed = materialize(batch)
        with background(self.spark) as submit:
            submit(self.quarantine.append, select_rejected_messages(parsed), tag)
            session_ticks = interval_join(
                select_valid_ticks(parsed),
                "broker_ts",
                self._sessions,
                "started_at",
                "stopped_at",
            )
            session_ticks = materialize(
                session_ticks.withColumn("day", trade_date("broker_ts"))
            )
        active_sessions = session_ticks.select(
            "day", "session", "started_at", "session_id"
        ).distinct()
        latest_session = F.max_by("session", F.struct("started_at", "session_id"))
        # Each date's alerts depend on the report for earlier dates. A live batch spans one date, or two at midnight.
        for day, session in sorted(
            active_sessions.groupBy("day").agg(latest_session).collect()
        ):
            ticks = session_ticks.filter(F.col("day") == day).select(
                "session", "broker_ts", *self.history.columns
            )
            self._write_date(ticks, day, session, f"{tag}-{day}")
        return True

    def read(self) -> DataFrame:
        alerts = self._feed.alerts.read()
        return alerts.select(
            F.col("session").cast("long").alias("session_id"),
            *alerts.drop("session").columns,
        )

    def _write_date(
        self, ticks: DataFrame, day: date, latest_session: str, tag: str
    ) -> None:
        # The history is written last, so if it has the tag, all other outputs are already committed.
        if self.history.has(tag):
            return
        with background(self.spark) as submit:
            report_future = (
                None if self.history.is_new() else submit(self._report_before, day)
            )
            deduplicated_future = submit(
                materialize, ticks.select(self.history.columns).distinct()
            )
            self._feed.add(ticks, tag, report_future)
            state = (
                self._feed.state.read()
                .filter(F.col("session") == latest_session)
                .drop("session")
            )
            write_snapshot(with_signals(finalize_stats(state)), self._snapshots, tag)
        self.history.append(deduplicated_future.result(), tag)

    def _report_before(self, day: date) -> None:
        midnight = datetime.combine(day, time(), UTC)
        order = ("ts", "seq", "msg_partition")
        self.report.run_on(
            self.history.read().filter(F.col("day") < day),
            midnight,
            order,
            tag=f"before-{day}",
        )
