"""The live job, which writes one message stream to the CSV history and the JSON snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwright import schemas
from tickwright.functions.order import arrival_order
from tickwright.operators.live import live_stats
from tickwright.plans.scratch import cached
from tickwright.sources.history import append_history, archive_rows, read_history
from tickwright.sources.messages import (
    select_valid_ticks,
    decode_ticks,
    parse_messages,
    select_rejected_messages,
)
from tickwright.sources.results import read_snapshot, write_snapshot
from tickwright.sources.stores import AppendTable, VersionedStore
from tickwright.sources.topics import LATEST, Topic
from tickwright.streaming.base import (
    BATCH_INTERVAL,
    DEFAULT_SESSION,
    StreamJob,
    await_all,
)

MAX_RETAINED_SNAPSHOTS = 40


class ArchiveJob(StreamJob):
    """Appends valid ticks from a message stream to the CSV history and quarantines rejected messages."""

    def __init__(
        self, spark: SparkSession, folder: str, session: str = DEFAULT_SESSION
    ):
        super().__init__(spark, folder, session)
        self.path = f"{folder}/history"
        self.quarantine = AppendTable(
            spark, f"{folder}/rejected_messages", schemas.REJECTED_MESSAGES
        )
        self.batches_appended = 0

    def transform(self, source: DataFrame) -> DataFrame:
        return parse_messages(source)

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        with cached(batch):
            total_count, rejected_count = batch.agg(
                F.count("*"), F.count("reason")
            ).first()
            if rejected_count:
                self.quarantine.append(select_rejected_messages(batch), tag)
            if total_count > rejected_count:
                append_history(select_valid_ticks(batch), self.path, tag)
                self.batches_appended += 1
        return True

    def read(self) -> DataFrame:
        return read_history(self.spark, self.path, "msg_partition")


class SnapshotJob(StreamJob):
    """Publishes the live statistics of all stocks in a tick stream after every batch.

    The state is one small row per stock. The current price is the last to arrive, and late ticks are included.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, session: str = DEFAULT_SESSION
    ):
        super().__init__(spark, folder, session)
        self.path = f"{folder}/snapshot"
        self._versions = VersionedStore(spark, self.path, keep=MAX_RETAINED_SNAPSHOTS)

    def transform(self, source: DataFrame) -> DataFrame:
        return live_stats(source, order=arrival_order(source))

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        return write_snapshot(batch, self._versions, tag)

    def read(self) -> DataFrame:
        return read_snapshot(self.spark, self.path)


class LiveJob:
    """Runs `ArchiveJob` and `SnapshotJob` concurrently on one source.

    A restart resumes the `session`. A new session name resets the statistics but appends to the same history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session: str = DEFAULT_SESSION,
        as_archived: bool = False,
    ):
        """With `as_archived`, the snapshot uses prices at the history's four-decimal precision instead of as sent."""
        self._as_archived = as_archived
        self.archive = ArchiveJob(spark, folder, session)
        self.snapshot = SnapshotJob(spark, folder, session)

    def subscribe(self, topic: Topic, starting_offsets: str = LATEST) -> DataFrame:
        """Return the topic's message stream, starting from the offsets at which this job first subscribed."""
        return self.archive.subscribe(topic, starting_offsets)

    def start(
        self, messages: DataFrame, interval: str | None = BATCH_INTERVAL
    ) -> list[StreamingQuery]:
        """Start or resume both streaming queries."""
        ticks = decode_ticks(messages)
        archive_query = self.archive.start(messages, interval)
        try:
            return [
                archive_query,
                self.snapshot.start(
                    archive_rows(ticks) if self._as_archived else ticks, interval
                ),
            ]
        except Exception:
            archive_query.stop()
            raise

    def run(self, messages: DataFrame, interval: str | None = BATCH_INTERVAL) -> None:
        """Run both streaming queries. If either fails, stop the other and raise the error."""
        await_all(self.start(messages, interval))

    def catch_up(self, messages: DataFrame) -> None:
        """Process all available messages and return once the output is written."""
        self.run(messages, interval=None)
