"""Tests for batch reports, daily reports and the dashboard payload. The corrupt files are synthetic."""

import json
import shutil
from datetime import UTC, date, datetime
from pathlib import Path
from threading import Event

import pytest

from tests.support import (
    START_EPOCH_SECONDS,
    assert_same_rows,
    with_scan_counter,
    create_messages_df,
    payload,
    run_duckdb_query,
    settings,
    table,
    create_ticks_df,
    create_ticks_from_prices,
    collect_sorted_tuples,
)
from tickwright import schemas
from tickwright.functions.times import DAY
from tickwright.jobs import refresh
from tickwright.jobs.dashboard import Dashboard
from tickwright.jobs.documents import build_watchlist_documents
from tickwright.jobs.market import MarketPipeline, repeat
from tickwright.jobs.report import ReportJob, analyse, build_batch_report
from tickwright.operators.live import live_stats
from tickwright.queries.reports import snapshot_push_series
from tickwright.sources.results import SECTIONS, read_report, write_snapshot
from tickwright.sources.stores import VersionedStore
from tickwright.sources.topics import FolderTopic

NOW = datetime.fromtimestamp(START_EPOCH_SECONDS + 0.256, UTC)
PRICES = {"B": [10, 8, 6, 4, 2], "A": [100] * 9 + [110]}


def read_json_lines(folder):
    return [
        json.loads(line)
        for part in sorted(Path(folder).rglob("*.json"))
        for line in part.open(encoding="utf-8")
    ]


def read_market_document(dashboard):
    """Read the latest payload's JSON document by concatenating its part files."""
    part_files = sorted(
        max(Path(dashboard.path).glob("version=*")).glob("document/*/part-*")
    )
    return json.loads(b"".join(map(Path.read_bytes, part_files)))


def test_missing_or_short_history_writes_no_report(spark, tmp_path):
    job = ReportJob(spark, str(tmp_path))
    assert not job.run(f"{tmp_path}/history.csv")
    (tmp_path / "history.csv").write_text(
        "stock,price,timestamp\n" + "A,1,1\n" * 4 + "A,nan,1\n"
    )
    assert not job.run(f"{tmp_path}/history.csv")
    assert not Path(job.path).exists()
    assert collect_sorted_tuples(job.quarantine.read(), "line_text") == [("A,nan,1",)]


def test_watchlist_and_market_documents_each_include_all_600_stocks(spark, folder):
    symbols = sorted([*map(str, range(597)), ',"\n', "]", "Ø\\"])
    ticks = create_ticks_from_prices(spark, dict.fromkeys(symbols, [1]))
    (watchlist_doc,) = build_watchlist_documents(
        ticks, table(spark, schemas.WATCHLISTS, [(1, symbol) for symbol in symbols])
    ).collect()
    assert (
        watchlist_doc.stocks
        == [entry.stock for entry in watchlist_doc.trends]
        == symbols
    )

    write_snapshot(live_stats(ticks), VersionedStore(spark, f"{folder}/snapshot"))
    ReportJob(spark, folder).run_on(ticks)
    dashboard = Dashboard(spark, folder, with_document=True)
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "20k",
        },
    ):
        assert dashboard.push(NOW)
        entries = collect_sorted_tuples(
            dashboard.document_entries().filter("section = 'trends'"),
            "entry_no",
            "entry",
        )
    market_doc = read_market_document(dashboard)
    assert (
        [entry["stock"] for entry in market_doc["stocks"]]
        == market_doc["batch"]["stocks"]
        == symbols
    )
    assert [(entry_no, json.loads(entry)) for entry_no, entry in entries] == list(
        enumerate(market_doc["batch"]["trends"], 1)
    )


def test_mover_cards_use_prices_as_stored_in_history(spark, folder):
    pipeline = MarketPipeline(spark, folder)
    topic = FolderTopic(f"{folder}/topic")
    messages = pipeline.live.subscribe(topic)
    topic.publish(
        create_messages_df(
            spark, [payload("A", price) for price in (1.00005, 1.00005, 1.0)]
        )
    )
    assert collect_sorted_tuples(
        pipeline.catch_up(messages), "current_price", "momentum"
    ) == [(1, -0.0001)]


def test_market_pipeline_writes_all_alert_types_and_pair_correlations(spark, folder):
    pipeline = MarketPipeline(spark, folder, correlated=["B", "A", "SILENT"])
    topic = FolderTopic(f"{folder}/topic")
    messages = pipeline.live.subscribe(topic)
    initial_payloads = [
        payload(stock, price, 5 * i)
        for stock, prices in PRICES.items()
        for i, price in enumerate(prices)
    ]
    for first_offset, payloads in (
        (0, [*initial_payloads, payload("SPARSE", 1)]),
        (100, [payload("B", 13), payload("A", 94)]),
    ):
        topic.publish(create_messages_df(spark, payloads, first_offset))
        pipeline.catch_up(messages)
    alerts = pipeline.alerts.read()
    assert collect_sorted_tuples(
        alerts.filter("msg_offset < 100").select("alert").distinct()
    ) == [
        ("ANOMALY",),
        ("SESSION_HIGH",),
        ("SESSION_LOW",),
    ]
    breakouts = collect_sorted_tuples(
        alerts.filter("alert LIKE 'BREAKOUT%'"), "msg_offset", "alert"
    )
    assert breakouts == [(100, "BREAKOUT_UP"), (101, "BREAKOUT_DOWN")]
    assert collect_sorted_tuples(pipeline.report.read().pairs, "pair") == [("A↔B",)]


def test_snapshot_push_totals_accumulate_to_full_feed_count(spark, awkward_tables):
    pushes = snapshot_push_series(spark, awkward_tables).orderBy("push_no").collect()
    totals = [push.total_messages for push in pushes]
    assert [push.push_no for push in pushes] == list(range(1, len(pushes) + 1))
    assert totals == sorted(totals) and totals[0] > 0
    assert (
        totals[-1]
        == pushes[-1].batch_total_rows
        == len(run_duckdb_query(awkward_tables, "FROM feed_ticks"))
    )


def test_daily_report_failure_is_isolated_and_backfilled_on_next_refresh(
    spark, folder, monkeypatch
):
    rows = [("A", price, day * DAY) for day in range(4) for price in (1, 2, 3)]
    daily_reports = refresh.DailyReports(spark, folder)
    original_assemble = refresh._assemble
    failing_date = date(2023, 11, 16)

    def failing_assemble(staging, run_date, path):
        if run_date == failing_date:
            raise OSError("disk full")
        original_assemble(staging, run_date, path)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_assemble", failing_assemble)
        assert daily_reports.refresh(create_ticks_df(spark, rows)) == [failing_date]
    assert collect_sorted_tuples(daily_reports.read_all().summary, "total_rows") == [
        (6,),
        (12,),
    ]

    assert daily_reports.refresh(create_ticks_df(spark, rows)) == []
    assert collect_sorted_tuples(daily_reports.read_all().summary, "total_rows") == [
        (6,),
        (9,),
        (12,),
    ]
    assert collect_sorted_tuples(read_report(spark, folder).summary, "total_rows") == [
        (12,)
    ]

    daily_reports.refresh(create_ticks_df(spark, [*rows, ("A", 9, 2 * DAY)]))
    assert collect_sorted_tuples(
        daily_reports.read_all().section("descriptive"), "count", "max"
    ) == [(6, 3), (10, 9), (13, 9)]


def test_price_correction_republishes_affected_reports_and_matches_full_recompute(
    spark, tmp_path
):
    rows = [
        (stock, (i * step) % 11, i // 9 * DAY + 5 * i)
        for stock, step in zip("AB", (3, 5))
        for i in range(27)
    ]
    daily_reports = refresh.DailyReports(spark, str(tmp_path))
    daily_reports.refresh(create_ticks_df(spark, [*rows, ("A", 500, DAY)]), as_of=NOW)
    original_paths = sorted(tmp_path.iterdir())

    corrected_ticks = create_ticks_df(spark, [*rows, ("A", 5, DAY)])
    instrumented_ticks, scan_count = with_scan_counter(corrected_ticks)
    daily_reports.refresh(instrumented_ticks, as_of=NOW)
    assert scan_count() <= 3
    assert [
        old == new
        for old, new in zip(original_paths, sorted(tmp_path.iterdir()), strict=True)
    ] == [True, False, False]
    actual = read_report(spark, str(tmp_path))
    expected = build_batch_report(corrected_ticks, as_of=NOW)
    assert (
        collect_sorted_tuples(actual.summary) == collect_sorted_tuples(expected.summary)
        and collect_sorted_tuples(actual.pairs)
        == collect_sorted_tuples(expected.pairs)
        != []
    )
    for section_name in SECTIONS:
        assert_same_rows(
            *(
                report.section(section_name).drop("predictions")
                for report in (actual, expected)
            )
        )


def test_repeat_continues_after_failures():
    stop, attempts = Event(), []

    def flaky_job():
        attempts.append(len(attempts))
        if len(attempts) < 3:
            raise OSError("not yet")
        stop.set()

    repeat(flaky_job, 0, stop)
    assert attempts == [0, 1, 2]


def test_watchlist_documents_analyse_only_watched_stocks(spark, monkeypatch):
    analysed_stocks = []

    def analyse_spy(ticks):
        analysed_stocks.extend(collect_sorted_tuples(ticks.select("stock").distinct()))
        return analyse(ticks)

    monkeypatch.setattr("tickwright.jobs.documents.analyse", analyse_spy)
    ticks = create_ticks_from_prices(
        spark, {"A": [1, 2, 3], "B": [3, 2, 1], "UNWATCHED": [5] * 9}
    )
    documents = build_watchlist_documents(
        ticks,
        table(spark, schemas.WATCHLISTS, [(1, "A"), (1, "B"), (1, "A"), (1, None)]),
    )
    assert analysed_stocks == [("A",), ("B",)]
    assert collect_sorted_tuples(documents, "stocks", "total_rows") == [(["A", "B"], 6)]
