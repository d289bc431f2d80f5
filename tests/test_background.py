"""Tests for pipeline steps that run concurrently in the background."""

from threading import Event

import pytest

from tests.support import (
    MICROS_PER_SECOND,
    START_EPOCH_SECONDS,
    payload,
    table,
    collect_sorted_tuples,
)
from tickwright import schemas
from tickwright.functions.times import DAY
from tickwright.jobs.sessions import SessionMarket
from tickwright.plans.background import background
from tickwright.plans.scratch import scratch_scope, store
from tickwright.streaming import feeds


def test_background_step_shares_scratch_scope_and_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError), scratch_scope(), background(spark) as submit:
        store_future = submit(store, spark.range(3))
        submit(divmod, 1, 0)
    assert not store_future.result().folder.exists()


def test_only_breakout_alerts_block_on_report(spark, folder, monkeypatch):
    price_events = [*enumerate([10, 11, 10, 11, 10]), (DAY, 50)]
    rows = [
        (
            seconds,
            (START_EPOCH_SECONDS + seconds) * MICROS_PER_SECOND,
            payload("A", price, seconds),
        )
        for seconds, price in price_events
    ]
    sessions = table(
        spark,
        "session_id bigint, started_at timestamp, stopped_at timestamp",
        [(1, 0, None)],
    )
    pipeline = SessionMarket(spark, folder, sessions)
    pipeline.write_batch(
        pipeline.transform(table(spark, schemas.MESSAGES, rows[:-1])), "first"
    )
    scan_started = Event()
    original_arrival_alerts = feeds.arrival_alerts
    original_run_on = pipeline.report.run_on

    def signal_and_scan(*args, **kwargs):
        scan_started.set()
        return original_arrival_alerts(*args, **kwargs)

    def wait_and_run_report(*args, **kwargs):
        assert scan_started.wait(60)
        return original_run_on(*args, **kwargs)

    monkeypatch.setattr(feeds, "arrival_alerts", signal_and_scan)
    monkeypatch.setattr(pipeline.report, "run_on", wait_and_run_report)
    pipeline.write_batch(
        pipeline.transform(table(spark, schemas.MESSAGES, rows[-1:])), "second"
    )
    assert collect_sorted_tuples(pipeline.read().filter("price = 50"), "alert") == [
        ("ANOMALY",),
        ("BREAKOUT_UP",),
        ("SESSION_HIGH",),
    ]
