"""Queries that run a streaming job over all available input and return its output.

For jobs that depend on arrival order or need to demonstrate recovery, the topic is replayed in offset
order with a restart partway through. The others read the table directly as a file stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.times import ts_us
from tickwright.jobs.sessions import SessionMarket
from tickwright.operators.bands import bollinger
from tickwright.operators.pairs import watched_pairs
from tickwright.operators.ticks import valid_ticks
from tickwright.plans.scratch import create_scratch_folder
from tickwright.queries.inputs import history_ticks, messages, watchlists
from tickwright.sources.messages import decode_ticks
from tickwright.sources.tables import read_table, stream_table
from tickwright.sources.topics import open_topic
from tickwright.streaming import feeds, trackers, windows
from tickwright.streaming.base import StreamJob, replay
from tickwright.streaming.correlation import PairCorrelationJob
from tickwright.streaming.live import ArchiveJob, LiveJob, SnapshotJob


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every tick from the topic to the CSV history, and return that history."""
    archive = ArchiveJob(spark, _create_scratch_folder(spark))
    replay(messages(spark, data_dir), archive.catch_up)
    return archive.read().select("seq", "stock", "price", ts_us())


def stream_live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running statistics and signals per stock, and return the last published snapshot."""
    return _run_on_feed(SnapshotJob(spark, _create_scratch_folder(spark)), data_dir)


def live_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job through a stop and restart, then join its snapshot with its archived tick counts."""
    folder = _create_scratch_folder(spark)
    replay(
        messages(spark, data_dir),
        lambda stream: LiveJob(spark, folder).catch_up(stream),
    )
    job = LiveJob(spark, folder)
    archive_by_stock = job.archive.read().groupBy("stock")
    archive_counts = archive_by_stock.agg(
        F.count("*").alias("archived_ticks"),
        F.count_distinct("seq").alias("archived_offsets"),
        F.max("seq").alias("last_offset"),
    )
    snapshot = job.snapshot.read().select(
        "stock", "total_ticks", "avg_price", "current_price"
    )
    return snapshot.join(archive_counts, "stock", "full")


def broker_live_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe the live job to a topic at the latest offsets, publish the feed, and return the job's snapshot.

    A folder-backed topic replaces the broker. The `live` command does the same with a `kafka://` address.
    """
    folder = _create_scratch_folder(spark)
    job = LiveJob(spark, folder)
    topic = open_topic(f"{folder}/topic")
    stream = job.subscribe(topic)
    topic.publish(messages(spark, data_dir))
    job.catch_up(stream)
    return job.snapshot.read()


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed per-stock statistics from the history, then upsert updates from the topic."""
    statistics = trackers.SeededStatistics(spark, _create_scratch_folder(spark))
    statistics.seed(history_ticks(spark, data_dir))
    replay(messages(spark, data_dir), statistics.catch_up)
    return statistics.read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for new highs, new lows and anomalies as messages arrive."""
    return _run_on_replayed_feed(
        feeds.Alerts(spark, _create_scratch_folder(spark)), data_dir
    ).drop("session", "msg_partition")


def live_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history, snapshot, daily report and alert stages on the topic, and return every session's alerts."""
    pipeline = SessionMarket(
        spark,
        _create_scratch_folder(spark),
        read_table(spark, data_dir, "stream_sessions"),
    )
    replay(messages(spark, data_dir), pipeline.catch_up, F.unix_micros("broker_ts"))
    return pipeline.read().drop("msg_partition")


def stream_band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live ticks that fall outside the historical bands, or whose stock has no bands."""
    bands = bollinger(history_ticks(spark, data_dir))
    return _run_on_feed(
        feeds.BandBreakoutsJob(spark, _create_scratch_folder(spark), bands), data_dir
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live ticks resent by producer retries."""
    deduplicated = _run_on_replayed_feed(
        feeds.Dedupe(spark, _create_scratch_folder(spark)), data_dir
    )
    return deduplicated.select("stock", ts_us(), "price")


def stream_recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each stock's 20-tick slope trend without reading the history."""
    return _run_on_replayed_feed(
        trackers.RecentTrend(spark, _create_scratch_folder(spark)), data_dir
    )


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each stock's ridge forecast as messages arrive, without retraining."""
    return _run_on_replayed_feed(
        trackers.Forecast(spark, _create_scratch_folder(spark)), data_dir
    )


def stream_bucket_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-second bucket prices from the topic, updating them when late ticks arrive."""
    return _run_on_feed(
        windows.BucketPrices(spark, _create_scratch_folder(spark)), data_dir
    )


def stream_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update correlations from the topic for stocks that share a watchlist."""
    pairs = watched_pairs(watchlists(spark, data_dir))
    return _run_on_feed(
        PairCorrelationJob(spark, _create_scratch_folder(spark), pairs), data_dir
    )


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's mean and volatility over 15-minute windows that slide every five minutes."""
    return _run_on_history(
        windows.SlidingStats(spark, _create_scratch_folder(spark)), data_dir
    )


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each stock's ticks into session windows separated by gaps of more than 30 minutes."""
    return _run_on_history(
        windows.ActivitySpells(spark, _create_scratch_folder(spark)), data_dir
    )


def _create_scratch_folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")


def _run_on_feed(job: StreamJob, data_dir: str) -> DataFrame:
    job.catch_up(decode_ticks(stream_table(job.spark, data_dir, "tick_messages")))
    return job.read()


def _run_on_replayed_feed(job: StreamJob, data_dir: str) -> DataFrame:
    replay(
        messages(job.spark, data_dir), lambda stream: job.catch_up(decode_ticks(stream))
    )
    return job.read()


def _run_on_history(job: StreamJob, data_dir: str) -> DataFrame:
    job.catch_up(valid_ticks(stream_table(job.spark, data_dir, "ticks")))
    return job.read()
