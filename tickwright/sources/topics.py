"""Message topics backed by Kafka, or by a folder when no broker is available.

Both expose messages as `msg_offset`, `broker_ts` and `payload`, so every job runs on either. Partitioned
topics add `msg_partition`, and their offsets are per partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.functions.numeric import ColumnOrName, as_column
from tickwright.sources.folders import Folder
from tickwright.sources.messages import with_partition
from tickwright.sources.stores import AppendTable
from tickwright.sources.tables import empty_table

# Default Kafka connection settings for the feed.
DEFAULT_SERVERS = "localhost:9092"
DEFAULT_TOPIC = "stock-data"

LATEST, EARLIEST = "latest", "earliest"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package.

    `options` are passed to the connector unchanged, for example `maxOffsetsPerTrigger` or security settings.
    """

    servers: str = DEFAULT_SERVERS
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the connector options for reading the topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for writing to the topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def subscribe(
        self, spark: SparkSession, offsets_path: str, starting_offsets: str = LATEST
    ) -> DataFrame:
        """Stream messages. `offsets_path` is unused because the connector checkpoints its starting offsets."""
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(starting_offsets)
        )
        return from_kafka_records(reader.load())

    def retained(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the broker."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self.reader_options(EARLIEST)).load()
        )

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        """Send messages with at-least-once delivery, since the broker cannot deduplicate by `tag`."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Each `publish` call commits its messages atomically."""

    path: str
    schema: str = schemas.MESSAGES

    def subscribe(
        self, spark: SparkSession, offsets_path: str, starting_offsets: str = LATEST
    ) -> DataFrame:
        """Stream messages from the topic.

        Starting from the latest offsets skips messages published before the first subscription. Those
        offsets are saved to `offsets_path`, so a restarted job still receives messages published while it was down.
        """
        if starting_offsets not in (LATEST, EARLIEST):
            raise ValueError(
                f"A folder topic starts at {LATEST} or {EARLIEST}, not {starting_offsets!r}"
            )
        if not Folder(spark, self.path).exists():
            self.publish(empty_table(spark, self.schema))
        stream = spark.readStream.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )
        if starting_offsets == EARLIEST:
            return stream
        offsets_df = (
            with_partition(self.retained(spark))
            .groupBy("msg_partition")
            .agg(F.max("msg_offset").alias("last"))
        )
        Folder(spark, offsets_path).publish(offsets_df.write.json)
        partition_col = (
            F.col("msg_partition") if "msg_partition" in stream.columns else F.lit(0)
        )
        for partition_id, last_offset in (
            spark.read.schema(offsets_df.schema).json(offsets_path).collect()
        ):
            stream = stream.filter(
                (partition_col != partition_id) | (F.col("msg_offset") > last_offset)
            )
        return stream

    def retained(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return AppendTable(spark, self.path, self.schema).read()

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        """Append messages with their existing offsets, unless this `tag` is already published."""
        AppendTable(messages.sparkSession, self.path, self.schema).append(messages, tag)


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for `kafka://servers/name?option=value`, or a folder topic for any other address."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    name = url.path.strip("/") or DEFAULT_TOPIC
    return KafkaTopic(url.netloc or DEFAULT_SERVERS, name, dict(parse_qsl(url.query)))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, preserving their partition and offset."""
    return records.selectExpr(
        "int(partition) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS broker_ts",
        "value AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, preserving the `key` column if present."""
    key_cols = ["key"] if "key" in messages.columns else []
    return messages.sortWithinPartitions("msg_offset").selectExpr(
        *key_cols, "payload AS value"
    )


def split_by_offset_range(
    messages: DataFrame, num_ranges: int, offset_col: ColumnOrName = "msg_offset"
) -> Iterator[DataFrame]:
    """Split retained messages into up to `num_ranges` consecutive ranges of the integer column `offset_col`."""
    min_offset, max_offset = messages.agg(F.min(offset_col), F.max(offset_col)).first()
    if min_offset is None:
        yield messages
        return
    bounds = [
        min_offset + (max_offset + 1 - min_offset) * i // num_ranges
        for i in range(num_ranges + 1)
    ]
    for start, end in pairwise(bounds):
        if start < end:
            yield messages.filter(as_column(offset_col).between(start, end - 1))
