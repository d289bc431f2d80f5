"""Streaming jobs match batch results regardless of micro-batch boundaries or crashes.

The malformed messages in these tests are synthetic.
"""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    MICROS_PER_SECOND,
    START_EPOCH_SECONDS,
    create_messages_df,
    payload,
    run_together,
    settings,
    table,
    create_ticks_df,
    collect_sorted_tuples,
)
from tickwright import schemas
from tickwright.functions.times import DAY, ts_us
from tickwright.jobs.sessions import SessionMarket
from tickwright.operators.bands import bollinger
from tickwright.operators.pairs import watched_pairs
from tickwright.plans.scratch import create_scratch_folder
from tickwright.queries import inputs, streams
from tickwright.session import DEFAULTS
from tickwright.sources.messages import decode_ticks
from tickwright.sources.stores import COMPACTION_THRESHOLD
from tickwright.sources.tables import read_table
from tickwright.sources.topics import (
    EARLIEST,
    FolderTopic,
    from_kafka_records,
    split_by_offset_range,
)
from tickwright.streaming import feeds, recovery, trackers, windows
from tickwright.streaming.correlation import PairCorrelationJob
from tickwright.streaming.live import ArchiveJob, LiveJob, SnapshotJob

LOW_PARALLELISM_CONF = {"spark.sql.shuffle.partitions": "2"}


def seeded_statistics(spark, folder, data_dir):
    job = trackers.SeededStatistics(spark, folder)
    job.seed(inputs.history_ticks(spark, data_dir))
    return job


JOB_FACTORIES = {
    "stream_archive": lambda spark, folder, _: ArchiveJob(spark, folder),
    "stream_live_snapshot": lambda spark, folder, _: SnapshotJob(spark, folder),
    "stream_alerts": lambda spark, folder, _: feeds.Alerts(spark, folder),
    "stream_dedupe": lambda spark, folder, _: feeds.Dedupe(spark, folder),
    "stream_recent_trend": lambda spark, folder, _: trackers.RecentTrend(spark, folder),
    "stream_forecast": lambda spark, folder, _: trackers.Forecast(spark, folder),
    "stream_bucket_prices": lambda spark, folder, _: windows.BucketPrices(
        spark, folder
    ),
    "snapshot_upsert": seeded_statistics,
    "live_alert_job": lambda spark, folder, data_dir: SessionMarket(
        spark, folder, read_table(spark, data_dir, "stream_sessions")
    ),
    "stream_band_breakouts": lambda spark, folder, data_dir: feeds.BandBreakoutsJob(
        spark, folder, bollinger(inputs.history_ticks(spark, data_dir))
    ),
    "stream_pair_correlation": lambda spark, folder, data_dir: PairCorrelationJob(
        spark, folder, watched_pairs(inputs.watchlists(spark, data_dir))
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, LOW_PARALLELISM_CONF):
        yield


@pytest.fixture
def topic(folder):
    return FolderTopic(f"{folder}/topic")


def process_backlog(job, topic):
    messages = job.subscribe(topic, EARLIEST)
    raw_message_job_types = (
        ArchiveJob
        | LiveJob
        | SessionMarket
        | recovery.RecoverableLiveJob
        | trackers.SeededStatistics
    )
    job.catch_up(
        messages if isinstance(job, raw_message_job_types) else decode_ticks(messages)
    )


def deliver(spark, job, topic, *batches):
    """Publish each batch of (stock, price, seconds) tuples and process it with the job."""
    for batch_index, batch in enumerate(batches):
        topic.publish(
            create_messages_df(
                spark,
                [payload(*tick) for tick in batch],
                first_offset=100 * batch_index,
            )
        )
        process_backlog(job, topic)


def inject_failure_after_write(job):
    """Make the job fail after writing a batch but before the checkpoint commit, so the batch is replayed."""
    original_write_batch = job.write_batch

    def write_then_fail(batch, tag):
        original_write_batch(batch, tag)
        raise OSError("power cut")

    job.write_batch = write_then_fail
    return job


@pytest.fixture(scope="module")
def after_a_crash(spark, awkward_tables, request):
    """Job output after three micro-batches, the second of which fails and is replayed."""

    def run_with_failure(job_name):
        session = spark.newSession()
        folder = create_scratch_folder(session, "test")
        topic = FolderTopic(f"{folder}/topic")

        def create_job():
            return JOB_FACTORIES[job_name](session, folder, awkward_tables)

        split_col = (
            F.unix_micros("broker_ts") if job_name == "live_alert_job" else "msg_offset"
        )
        with settings(session, LOW_PARALLELISM_CONF):
            for batch_index, batch in enumerate(
                split_by_offset_range(
                    inputs.messages(session, awkward_tables), 3, split_col
                )
            ):
                topic.publish(batch)
                if batch_index == 1:
                    with pytest.raises(StreamingQueryException, match="power cut"):
                        process_backlog(inject_failure_after_write(create_job()), topic)
                process_backlog(create_job(), topic)
            return create_job().read()

    with run_together(request, run_with_failure) as outcome:
        yield outcome


def test_live_job_stops_when_either_sink_fails(spark, folder, topic):
    topic.publish(create_messages_df(spark, [payload("A", 1)]))
    job = LiveJob(spark, folder)
    inject_failure_after_write(job.snapshot)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.run(job.subscribe(topic, EARLIEST), interval="1 second")
    assert spark.streams.active == []


def test_batch_without_valid_ticks_writes_only_to_quarantine(spark, folder, topic):
    topic.publish(create_messages_df(spark, [b"heartbeat", None]))
    archive = ArchiveJob(spark, folder)
    process_backlog(archive, topic)
    assert not Path(archive.path).exists()
    quarantined = collect_sorted_tuples(
        archive.quarantine.read(), "msg_offset", "reason", "payload"
    )
    assert quarantined == [(0, "MALFORMED", b"heartbeat"), (1, "EMPTY", None)]


def test_new_checkpoint_starts_new_session_and_preserves_history(spark, folder, topic):
    deliver(spark, LiveJob(spark, folder), topic, [("A", 1, 0)])
    job = LiveJob(spark, folder, session="second")
    messages = job.subscribe(topic)
    topic.publish(create_messages_df(spark, [payload("A", 3)], first_offset=1))
    job.catch_up(messages)
    assert collect_sorted_tuples(job.snapshot.read(), "total_ticks", "avg_price") == [
        (1, 3)
    ]
    assert collect_sorted_tuples(job.archive.read(), "price") == [(1,), (3,)]


def test_restart_with_latest_offsets_reads_messages_published_during_downtime(
    spark, folder, topic
):
    topic.publish(create_messages_df(spark, [payload("BEFORE", 1)]))
    ArchiveJob(spark, folder).subscribe(topic)
    topic.publish(create_messages_df(spark, [payload("MEANWHILE", 1)], first_offset=1))
    archive = ArchiveJob(spark, folder)
    archive.catch_up(archive.subscribe(topic))
    assert collect_sorted_tuples(archive.read(), "stock") == [("MEANWHILE",)]


def test_late_tick_merges_two_session_windows(spark, folder, topic):
    job = windows.ActivitySpells(spark, folder)
    deliver(
        spark,
        job,
        topic,
        [("A", 1, 0), ("A", 2, 3600), ("A", 3, 5400.000001)],
        [("A", 9, 1800)],
    )
    assert collect_sorted_tuples(
        job.read(), "tick_count", "min_price", "max_price"
    ) == [(1, 3, 3), (3, 1, 9)]


def test_sliding_stats_include_arbitrarily_late_ticks_without_state_store(
    spark, folder, topic
):
    job = windows.SlidingStats(spark, folder)
    deliver(spark, job, topic, [("A", 1, 0), ("B", 1, 30 * DAY)], [("A", 3, 0)])
    assert (
        collect_sorted_tuples(job.read().filter("stock = 'A'"), "avg_price")
        == [(2,)] * 3
    )
    assert not Path(job.checkpoint, "state").exists()


def test_deduplication_drops_arbitrarily_late_duplicates_without_state_store(
    spark, folder, topic
):
    job = feeds.Dedupe(spark, folder)
    deliver(
        spark,
        job,
        topic,
        [("A", 1, 0), ("A", 1, 0), ("B", 3, 30 * DAY)],
        [("A", 1, 0), ("A", 2, 0)],
    )
    assert collect_sorted_tuples(job.read(), "price") == [(1,), (2,), (3,)]
    assert not Path(job.checkpoint, "state").exists()


@pytest.mark.parametrize(
    ("make", "ticks"),
    [(windows.BucketPrices, "sum(tick_count)"), (feeds.Dedupe, "count(*)")],
)
def test_new_batches_do_not_read_or_rewrite_old_partition(spark, tmp_path, make, ticks):
    job = make(spark, str(tmp_path))
    job.write_batch(create_ticks_df(spark, [("A", 1, 0)]), "old")
    (old_file,) = tmp_path.rglob("*.parquet")
    original_bytes = old_file.read_bytes()
    # Deliberately corrupt the file so that any batch that reads it fails.
    old_file.write_bytes(b"unreadable")
    for batch_index in range(40):
        job.write_batch(
            create_ticks_df(spark, [("A", batch_index, DAY + batch_index)]),
            f"new-{batch_index}",
        )
    assert old_file.read_bytes() == b"unreadable"
    assert len(list(tmp_path.rglob("*.parquet"))) == 1 + 40 - COMPACTION_THRESHOLD

    old_file.write_bytes(original_bytes)
    job.write_batch(create_ticks_df(spark, [("A", 2, 0)]), "late")
    assert collect_sorted_tuples(make(spark, str(tmp_path)).read(), ticks) == [(42,)]


def create_kafka_messages_df(spark, rows):
    """Build messages from Kafka (partition, offset, broker seconds since START_EPOCH_SECONDS, payload) tuples."""
    records = [
        (partition, offset, (START_EPOCH_SECONDS + seconds) * MICROS_PER_SECOND, value)
        for partition, offset, seconds, value in rows
    ]
    return from_kafka_records(
        table(
            spark,
            "partition int, offset bigint, timestamp timestamp, value binary",
            records,
        )
    )


def test_current_price_uses_broker_timestamp_order_across_partitions(spark, folder):
    topic = FolderTopic(f"{folder}/topic", schemas.PARTITIONED_MESSAGES)
    job = LiveJob(spark, folder)
    topic.publish(
        create_kafka_messages_df(
            spark,
            [
                (0, 900, 1, payload("A", 1)),
                (1, 3, 99, payload("A", 2)),
                (1, 4, 99, b"?"),
            ],
        )
    )
    with settings(spark, DEFAULTS):
        process_backlog(job, topic)
    assert collect_sorted_tuples(job.snapshot.read(), "current_price") == [(2,)]
    assert collect_sorted_tuples(job.archive.read(), "msg_partition", "seq") == [
        (0, 900),
        (1, 3),
    ]
    assert collect_sorted_tuples(
        job.archive.quarantine.read(), "msg_partition", "msg_offset"
    ) == [(1, 4)]


def test_missed_offset_ranges_are_replayed_exactly_once_after_interruption(
    spark, folder, monkeypatch
):
    rows = [(0, offset, offset, payload("A", offset)) for offset in range(6)]
    rows += [(1, 0, 5, payload("A", 9)), (1, 1, 6, b"?")]
    topic = FolderTopic(f"{folder}/topic", schemas.PARTITIONED_MESSAGES)
    job = recovery.RecoverableLiveJob(spark, folder)
    topic.publish(create_kafka_messages_df(spark, [rows[1], rows[4], rows[5]]))
    process_backlog(job, topic)

    retained_messages = create_kafka_messages_df(spark, rows)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(recovery, "write_snapshot", lambda *_: 1 / 0)
        job.recover(retained_messages)
    job.recover(retained_messages)
    job.replay(
        retained_messages, table(spark, recovery.OFFSET_RANGES_SCHEMA, [(0, 0, 5)])
    )
    topic.publish(create_kafka_messages_df(spark, rows[-2:]))
    process_backlog(job, topic)

    assert collect_sorted_tuples(job.missed.read()) == [(0, 0, 0), (0, 2, 3), (1, 0, 1)]
    assert collect_sorted_tuples(job.deliveries()) == [("A", 3, 4, 1, 0, 9)]
    assert collect_sorted_tuples(job.read(), "total_ticks") == [(7,)]
    assert collect_sorted_tuples(
        job.archive.quarantine.read(), "msg_partition", "msg_offset"
    ) == [(1, 1)]


def test_stream_can_be_republished_to_another_topic(spark, folder, topic):
    publisher = feeds.TickPublisherJob(spark, folder, FolderTopic(f"{folder}/copy"))
    deliver(spark, publisher, topic, [("A", 1.234, 0)], [("B", 2, 1)])
    assert collect_sorted_tuples(decode_ticks(publisher.read()), "stock", "price") == [
        ("A", 1.23),
        ("B", 2),
    ]
