"""Shared support for streaming jobs: output folders, checkpoints and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwright.functions.numeric import ColumnOrName
from tickwright.plans import sizing
from tickwright.plans.scratch import create_scratch_folder, scratch_scope
from tickwright.sources.tables import batch_bytes
from tickwright.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    Topic,
    split_by_offset_range,
)

BATCH_INTERVAL = "3 seconds"
DEFAULT_SESSION = "default"

_POLL_SECONDS = 0.05


class StreamJob(ABC):
    """A streaming query that stores its outputs and checkpoint under one folder.

    Spark reruns a micro-batch if the job stopped before committing it. To make writes idempotent, each batch
    has a tag that is stable across retries, and the output tables skip tags they have already committed.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, session: str = DEFAULT_SESSION
    ):
        """Each `session` has its own checkpoint, so a new name starts with fresh offsets and state."""
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoints/{session}/{type(self).__name__}"

    def subscribe(self, topic: Topic, starting_offsets: str = LATEST) -> DataFrame:
        """Stream the topic's messages, starting from the offsets of this job's first subscription."""
        return topic.subscribe(
            self.spark, f"{self.checkpoint}-bookmark", starting_offsets
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `write_batch`."""
        return source

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, tag: str) -> bool:
        """Write one micro-batch. Return False without reading it if it is already committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, source: DataFrame, interval: str | None = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the job. Without an interval, process all available data and then stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame) -> None:
        """Process all available data, blocking until it is written."""
        await_all([self.start(source, interval=None)])

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            was_consumed = self.write_batch(batch_df, f"{query_id}-{batch_id:010d}")
        if not was_consumed:
            # Force evaluation, since Spark commits a batch's streaming state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def replay(
    messages: DataFrame,
    consume: Callable[[DataFrame], None],
    offset_col: ColumnOrName = "msg_offset",
) -> None:
    """Replay retained messages through a job in `offset_col` order, simulating a broker.

    Messages are split into at least two ranges, sized to fit the cluster, and published to a scratch topic. After
    each batch, `consume` receives the topic as a stream and must process all available data, so the job stops and
    resumes from its checkpoint between batches.
    """
    spark = messages.sparkSession
    scratch_dir = create_scratch_folder(spark, "replay")
    topic = FolderTopic(f"{scratch_dir}/topic", messages.schema.toNullable().toDDL())
    num_batches = max(
        2, ceil((sizing.source_bytes(messages) or 0) / batch_bytes(spark))
    )
    for batch_df in split_by_offset_range(messages, num_batches, offset_col):
        topic.publish(batch_df)
        consume(topic.subscribe(spark, f"{scratch_dir}/bookmark", EARLIEST))
