"""Input readers shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators.ticks import valid_ticks
from tickwright.sources.messages import decode_ticks
from tickwright.sources.tables import read_table


def history_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ticks from the typed history table."""
    return valid_ticks(read_table(spark, data_dir, "ticks"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages retained in the topic."""
    return read_table(spark, data_dir, "tick_messages")


def feed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's retained messages into ticks."""
    return decode_ticks(messages(spark, data_dir))


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of all watchlists."""
    return read_table(spark, data_dir, "watchlists")
