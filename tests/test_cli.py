"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_tuples
from tickwright.cli import parse_args
from tickwright.jobs.dashboard import Dashboard
from tickwright.jobs.history import MergedHistory
from tickwright.sources.results import read_report
from tickwright.streaming.windows import BucketPrices


def run(spark, *argv):
    args = parse_args(argv)
    args.run(spark, args)


def test_end_to_end_from_stored_ticks_to_dashboard(spark, awkward_tables, folder):
    ticks_args = ("--ticks", f"{awkward_tables}/ticks.parquet")
    topic_args = ("--topic", f"{folder}/topic")
    stream_args = (
        *topic_args,
        "--folder",
        folder,
        "--starting-offsets",
        "earliest",
        "--once",
    )
    history_args = ("--history", f"{folder}/history")
    expected_count = len(
        run_duckdb_query(awkward_tables, "FROM valid_ticks WHERE ts_us >= 0")
    )

    run(spark, "publish", *ticks_args, *topic_args)
    run(spark, "live", *stream_args)
    run(spark, "report", *history_args, "--folder", folder)
    run(spark, "dashboard", "--folder", folder)
    assert collect_sorted_tuples(
        Dashboard(spark, folder).headline(), "total_messages", "batch_total_rows"
    ) == [(expected_count, expected_count)]

    run(spark, "stream", "buckets", *stream_args)
    assert collect_sorted_tuples(
        BucketPrices(spark, folder).read(), "sum(tick_count)"
    ) == [(expected_count,)]
    run(spark, "compact", *history_args, "--folder", f"{folder}/compact")
    run(
        spark,
        "report",
        "--history",
        f"{folder}/compact",
        "--compacted",
        "--folder",
        f"{folder}/again",
    )
    reports = (
        read_report(spark, f"{output_dir}/report")
        for output_dir in (folder, f"{folder}/again")
    )
    assert_same_rows(*(report.section("trends") for report in reports))
    run(spark, "backfill", *ticks_args, *topic_args, "--folder", f"{folder}/merged")
    assert (
        collect_sorted_tuples(
            MergedHistory(spark, f"{folder}/merged").quarantine.read(), "reason"
        )
        == [("BAD_TIME",)] * 6
    )


def test_query_command_prints_or_writes_results(spark, awkward_tables, folder, capsys):
    run(spark, "query", "top_movers", "--data", awkward_tables)
    assert "mover_rank" in capsys.readouterr().out
    run(
        spark,
        "query",
        "top_movers",
        "--data",
        awkward_tables,
        "--output",
        f"{folder}/movers",
    )
    assert spark.read.parquet(f"{folder}/movers").count() == 3


@pytest.mark.parametrize("argv", [[], ["live"], ["query", "unknown", "--data", "x"]])
def test_rejects_invalid_arguments(argv):
    with pytest.raises(SystemExit):
        parse_args(argv)
