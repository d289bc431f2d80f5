"""Queries that publish to, decode and monitor the tick topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.functions.times import ts_us
from tickwright.operators import audits, sessions
from tickwright.plans.projections import with_fields_once
from tickwright.plans.scratch import create_scratch_folder
from tickwright.queries.inputs import feed_ticks, history_ticks, messages
from tickwright.sources.messages import (
    encode_ticks,
    parse_messages,
    select_rejected_messages,
)
from tickwright.sources.stores import OverwriteTable
from tickwright.sources.tables import read_table
from tickwright.sources.topics import FolderTopic


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history as JSON messages, and return each message with its parsed fields."""
    topic = FolderTopic(f"{create_scratch_folder(spark, 'feed')}/topic")
    topic.publish(encode_ticks(history_ticks(spark, data_dir)))
    published = topic.retained(spark).selectExpr(
        "msg_offset AS seq", "cast(payload AS string) AS message"
    )
    payload = F.from_json(
        "message", "stock string, price double, timestamp decimal(18,6)"
    )
    parsed = with_fields_once(published, payload)
    return parsed.select(
        "seq", "message", "stock", "price", ts_us(F.timestamp_seconds("timestamp"))
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid message into a typed tick."""
    return feed_ticks(spark, data_dir).select("seq", "stock", "price", ts_us())


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, and return the rejection reason for each."""
    quarantine = OverwriteTable(
        spark, create_scratch_folder(spark, "rejects"), schemas.REJECTED_MESSAGES
    )
    quarantine.replace(
        select_rejected_messages(parse_messages(messages(spark, data_dir)))
    )
    payload_size = F.zeroifnull(F.length("payload")).cast("long")
    return quarantine.read().select(
        "msg_offset", "reason", payload_size.alias("payload_bytes")
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message throughput, rejects and producer-to-broker latency per minute."""
    return audits.feed_latency(messages(spark, data_dir))


def feed_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the history where they overlap, reporting missing and extra ticks per stock."""
    return audits.reconcile(history_ticks(spark, data_dir), messages(spark, data_dir))


def outage_missed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ticks that arrived while no stream session was running, with the offsets to replay."""
    return sessions.missed_messages(
        messages(spark, data_dir), read_table(spark, data_dir, "stream_sessions")
    )
