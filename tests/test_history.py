"""Tests for the CSV history and its maintenance jobs. All malformed lines are synthetic test data."""

import zlib
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_messages_df,
    payload,
    table,
    create_ticks_df,
    collect_sorted_tuples,
)
from tickwright import schemas
from tickwright.functions.times import DAY
from tickwright.jobs.history import (
    CleanHistory,
    CompactedHistory,
    MergedHistory,
    RetainedHistory,
)
from tickwright.jobs.models import PriceSketches
from tickwright.sources.stores import AppendTable

TICK_COLUMNS = ("stock", "price", "unix_micros(ts)")

LINE_CASES = {
    "A,1.5,2": ("ACCEPTED", "A", 1.5, 2_000_000),
    '"A, ""B""","-1e1","0.0001"': ("ACCEPTED", 'A, "B"', -10, 100),
    " 007 ,.5,0": ("ACCEPTED", " 007 ", 0.5, 0),
    '"""",1,1': ("ACCEPTED", '"', 1, 1_000_000),
    "stock,price,timestamp": ("HEADER", None, None, None),
    "": ("BLANK", None, None, None),
}
MALFORMED_LINES = [
    " ",
    ",1,2",
    '"",1,2',
    "A,,2",
    "A,nan,2",
    "A,inf,2",
    "A,1e999,2",
    "A,1d,2",
    "A,1,-1",
    "A,1,1e10",
    "A,1",
]
MALFORMED_LINES += [
    "A,1,2,",
    "A,1,2B,1,2",
    '"A,1,2',
    'A",1,2',
    'A,"1,2',
    "A,1,2" * 5_000,
    '"' + 'a""' * 5_000,
]


def create_lines_df(spark, lines, name="f.csv"):
    return table(spark, schemas.REJECTED_LINES, [(name, line) for line in lines])


def test_compaction_overwrites_only_affected_date_partitions(spark, folder):
    history = CompactedHistory(spark, folder)
    history.compact(create_lines_df(spark, ["A,1,0", f"A,2,{DAY}", "torn"]))
    for _ in range(2):
        history.compact(create_lines_df(spark, [f"A,3,{DAY}", f"A,3,{DAY}", "torn"]))
    rows = collect_sorted_tuples(
        CompactedHistory(spark, folder).ticks.read(), "trade_date", "price"
    )
    assert rows == [(date(1970, 1, 1), 1), (date(1970, 1, 2), 3), (date(1970, 1, 2), 3)]
    assert collect_sorted_tuples(history.quarantine.read()) == [("f.csv", "torn")]


def test_compaction_is_idempotent_and_preserves_rejects_from_other_files(spark, folder):
    CompactedHistory(spark, folder).compact(
        create_lines_df(spark, [f"B,1,{DAY}", "earlier"], name="e.csv")
    )
    for malformed_line in ("first", "second", "third"):
        CompactedHistory(spark, folder).compact(
            create_lines_df(spark, ["A,1,0", "A,2,1", malformed_line])
        )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{folder}/ticks"), "stock", "price"
    ) == [("A", 1), ("A", 2), ("B", 1)]
    assert len(list(Path(folder, "ticks").iterdir())) == 2
    assert collect_sorted_tuples(CompactedHistory(spark, folder).quarantine.read()) == [
        ("e.csv", "earlier"),
        ("f.csv", "third"),
    ]


def test_interrupted_or_repeated_expiry_preserves_statistics(
    spark, folder, monkeypatch
):
    history = RetainedHistory(spark, folder)
    history.store(
        create_ticks_df(
            spark, [("A", price**2, price // 4 * DAY) for price in range(16)]
        )
    )
    stat_exprs = ("kept_ticks + expired_ticks", "* EXCEPT (kept_ticks, expired_ticks)")
    expected = collect_sorted_tuples(history.statistics(), *stat_exprs)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(history.ticks, "drop_dates", lambda dates: 1 / 0)
        history.expire(keep_dates=1)
    assert collect_sorted_tuples(history.statistics(), *stat_exprs) == expected

    for _ in range(2):
        history.expire(keep_dates=1)
    assert collect_sorted_tuples(history.statistics(), *stat_exprs) == expected
    assert (
        spark.read.parquet(f"{folder}/ticks").count(),
        spark.read.parquet(f"{folder}/expired").count(),
    ) == (4, 3)


def test_cleaning_quarantines_invalid_rows_and_is_idempotent(spark, folder):
    raw_df = create_ticks_df(
        spark,
        [
            ("A", 1, 0),
            ("A", 1, 0),
            ("A", 2, 0),
            ("a", 1, 0),
            ("", 1, 0),
            ("A", None, 0),
        ],
    )
    history = CleanHistory(spark, folder)
    history.rebuild(raw_df)
    assert collect_sorted_tuples(history.ticks.read(), "seq", "copies") == [
        (0, 2),
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted_tuples(history.quarantine.read(), "seq") == [(4,), (5,)]
    history.rebuild(history.ticks.read())
    assert collect_sorted_tuples(history.ticks.read(), "seq") == [(0,), (2,), (3,)]


def test_merge_recovers_from_failed_append_and_is_idempotent(
    spark, folder, monkeypatch
):
    messages_df = create_messages_df(
        spark,
        [payload("A", 1.00004, 0.00004), payload("A", 2), payload("A", 2), b"junk"],
    )
    history = MergedHistory(spark, folder)
    history.seed(create_ticks_df(spark, [("A", 1, 0), ("A", 1, 0)]))

    def failing_append(df):
        AppendTable.append(
            history.ticks, df.withColumn("seq", F.raise_error("lost").cast("long"))
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(history.ticks, "append", failing_append)
        history.merge(messages_df)
    assert history.ticks.read().count() == 2

    for _ in range(2):
        history.merge(messages_df)
    assert collect_sorted_tuples(history.ticks.read(), "price", "backfilled") == [
        (1, False),
        (1, False),
        (2, True),
    ]
    assert collect_sorted_tuples(history.quarantine.read(), "payload") == [(b"junk",)]


def test_sketch_update_adds_new_date_without_rewriting_earlier_partitions(
    spark, folder
):
    rows = [("A", price, day * DAY) for day, price in enumerate((1, 2, 3, 4))]
    sketches = PriceSketches(spark, folder)
    sketches.update(create_ticks_df(spark, rows[:3]))
    partitions_before = sorted(sketches.table.partitions().items())
    sketches.update(create_ticks_df(spark, rows))
    assert sorted(sketches.table.partitions().items())[:2] == partitions_before[:2]
    assert collect_sorted_tuples(sketches.percentiles().filter("period = 'ALL'")) == [
        ("A", "ALL", 4, 1, 2, 3, 4)
    ]


def test_late_and_corrected_ticks_update_only_affected_sketch_partitions(spark, folder):
    sketches = PriceSketches(spark, folder)
    sketches.update(
        create_ticks_df(spark, [("A", 500, 0), ("A", 2, DAY), ("A", 3, 2 * DAY)])
    )
    latest_partition = max(sketches.table.partitions().items())
    sketches.update(
        create_ticks_df(
            spark, [("A", 1, 0), ("A", 2, DAY), ("A", 3, 2 * DAY), ("A", 4, DAY)]
        )
    )
    assert max(sketches.table.partitions().items()) == latest_partition
    assert collect_sorted_tuples(sketches.percentiles().filter("period = 'ALL'")) == [
        ("A", "ALL", 4, 1, 2, 3, 4)
    ]
