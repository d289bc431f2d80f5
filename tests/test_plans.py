"""Skew handling changes how work is partitioned but never changes the result."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    with_scan_counter,
    get_physical_plan,
    settings,
    table,
    collect_sorted_tuples,
)
from tickwright.functions import moments
from tickwright.functions.order import TICK_ORDER
from tickwright.jobs.report import build_batch_report
from tickwright.operators.correlation import correlate_stocks
from tickwright.operators.ticks import busiest_stocks
from tickwright.plans import measures
from tickwright.plans.joins import fan_out_join, lookup_join, salted_join
from tickwright.plans.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    shared_checkpoint_folder,
    store,
)
from tickwright.plans.series import Series
from tickwright.sources.folders import Folder

NUM_ROWS = 30_000
HIGH_PARALLELISM_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed ticks: a third of the rows share one stock and one timestamp."""
    ticks = spark.range(NUM_ROWS).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 'HOT', string(id % 200)) AS stock",
        "round(100 + sin(id), 2) AS price",
        "timestamp_seconds(if(id % 3 = 0, 0, pmod(hash(id), 5000))) AS ts",
    )
    return materialize(ticks)


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            df.groupBy(F.spark_partition_id()).agg(F.count(df.columns[-1]))
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [("stock",), ()])
def test_split_scan_matches_plain_window_functions(skewed, as_if_large, keys):
    series = Series.of(skewed, keys) if keys else Series.of_all(skewed, TICK_ORDER)
    assert series.is_split
    scanned = series.scan(
        running={"moments": measures.price_moments(), "total": measures.total("seq")},
        before={"position": measures.count(), "high": measures.maximum("price")},
        overall={"low": measures.minimum("price")},
    )
    window = Window.partitionBy(*keys).orderBy("ts", "seq")
    expected = skewed.select(
        "seq",
        F.zeroifnull(F.stddev("price").over(window)).alias("std"),
        F.sum("seq").over(window).alias("total"),
        (F.count("*").over(window) - 1).alias("position"),
        F.max("price")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("high"),
        F.min("price").over(Window.partitionBy(*keys)).alias("low"),
    )
    assert_same_rows(
        scanned.rows.withColumn("std", moments.sample_std("moments")).select(
            expected.columns
        ),
        expected,
    )


def test_sliding_frames_span_slices_shorter_than_the_frame(skewed, as_if_large):
    def add_rolling_sum(df, window):
        return df.withColumn("around", F.sum("seq").over(window.rowsBetween(-9, 6)))

    subset = skewed.filter("seq < 60")
    series = Series.of(subset)
    assert series.is_split
    expected = add_rolling_sum(subset, Window.partitionBy("stock").orderBy("ts", "seq"))
    assert_same_rows(series.sliding(add_rolling_sum, before=9, after=6).rows, expected)


def test_scan_supports_thousands_of_slices_per_key(spark, skewed, as_if_large):
    hot_key_ticks = skewed.filter("stock = 'HOT'")
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        numbered = (
            Series.of(hot_key_ticks).scan(before={"position": measures.count()}).rows
        )
        assert collect_sorted_tuples(
            numbered, "count(*)", "every(seq = 3 * position)"
        ) == [(NUM_ROWS // 3, True)]


def test_small_keys_use_one_shuffle_without_splitting(skewed):
    series = Series.of(skewed)
    plan = get_physical_plan(series.scan(running={"n": measures.count()}).rows)
    assert not series.is_split
    assert plan.count("Exchange") == 1


def test_split_series_scans_input_at_most_three_times(skewed, as_if_large):
    ticks, scan_count = with_scan_counter(materialize(skewed))
    series = Series.of(ticks)
    assert series.is_split and collect_sorted_tuples(
        series.scan(running={"n": measures.count()}).rows, "max(n)"
    ) == [(NUM_ROWS // 3,)]
    assert scan_count() <= 3


def test_correlation_and_batch_report_avoid_redundant_scans(skewed):
    ticks, scan_count = with_scan_counter(materialize(skewed))
    correlate_stocks(ticks, busiest_stocks(ticks)).pairs.collect()
    assert scan_count() == 2
    build_batch_report(ticks).stocks.collect()
    assert scan_count() == 2 + 4


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(
    spark, skewed, as_if_large
):
    with settings(spark, HIGH_PARALLELISM_CONF):
        assert (
            max_partition_fraction(
                Series.of(skewed).scan(running={"high": measures.maximum("price")}).rows
            )
            < 0.12
        )


def test_lookup_join_spreads_hot_key_when_too_large_to_broadcast(
    spark, skewed, as_if_large
):
    with settings(spark, HIGH_PARALLELISM_CONF):
        joined = lookup_join(skewed, skewed.groupBy("stock").count(), ["stock"])
        assert "SortMergeJoin" in get_physical_plan(joined)
        assert max_partition_fraction(joined) < 0.12


def test_fan_out_join_spreads_small_input_across_partitions(spark, skewed):
    watchlists = table(
        spark,
        "stock string, list_id bigint",
        [("HOT", list_id) for list_id in range(2_000)],
    )
    joined = fan_out_join(skewed.filter("seq < 300"), watchlists, ["stock"])
    assert joined.distinct().count() == joined.count() == 100 * 2_000
    assert max_partition_fraction(joined) < 0.4


def test_fan_out_join_scans_input_once_when_keys_exceed_broadcast_threshold(spark):
    df, scan_count = with_scan_counter(spark.range(3_000).toDF("key"))
    targets = spark.range(2_200).selectExpr(
        "if(id < 2000, id, 0) AS key", "id AS target"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8000"}):
        assert_same_rows(fan_out_join(df, targets, ["key"]), targets)
    assert scan_count() == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, at_any_size, how):
    lookup = table(
        spark,
        "stock string, note string",
        [("HOT", "a"), ("HOT", "b"), ("7", "c"), (None, "d")],
    )
    assert_same_rows(
        lookup_join(skewed, lookup, ["stock"], how), skewed.join(lookup, "stock", how)
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = os.path.dirname(materialize(spark.range(3)).inputFiles()[0])
        assert shared_checkpoint_folder(spark).removeprefix("file:") in inner_path
        assert Folder(spark, inner_path).exists()
    assert not Folder(spark, inner_path).exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_folder_setting():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}, sparkContext=cluster_context
    )
    assert shared_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_scratch_table_can_be_discarded_before_scope_exit(spark):
    stored = store(spark.range(3))
    stored.folder.discard()
    assert not stored.folder.exists()


@pytest.mark.parametrize("key", ["stock", "nullif(stock, 'HOT')"])
def test_salted_left_join_spreads_hot_or_null_key_using_given_counts(
    spark, skewed, as_if_large, key
):
    df = materialize(skewed.selectExpr(f"{key} AS stock", "seq"))
    key_counts = materialize(df.dropna().groupBy("stock").count())
    with settings(spark, HIGH_PARALLELISM_CONF):
        joined = salted_join(df, key_counts, ["stock"], "left", key_counts)
        assert (
            max_partition_fraction(joined.selectExpr("seq + zeroifnull(count) AS seen"))
            < 0.2
        )
        assert_same_rows(joined, df.join(key_counts, "stock", "left"))
