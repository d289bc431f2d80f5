"""Correlations for selected stock pairs, each computed over the time buckets common to both stocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.numeric import round_half_up
from tickwright.functions.times import DAY, HOUR, MINUTE, trade_date
from tickwright.operators.buckets import period_changes, period_prices
from tickwright.operators.correlation import MIN_BUCKETS, self_join_pairs, pearson
from tickwright.operators.ticks import (
    LEADERS,
    busiest_stocks,
    filter_by_symbols,
    watchlist_entries,
)
from tickwright.plans import sizing
from tickwright.plans.joins import TARGETS_PER_TILE, fan_out_join, lookup_join
from tickwright.plans.ranking import top_k
from tickwright.plans.scratch import materialize, store

PAIR_KEYS = ("stock_a", "stock_b")

# Series are shuffled as pages, each packing this many consecutive buckets into one row.
PAGE_BUCKETS = 512

# Target number of values each task looks up in the other stock of a pair.
VALUES_PER_TASK = 2**21

# Target bytes of stored source ticks per task when sorting values into pages.
SOURCE_BYTES_PER_TASK = 2**24

_PAGE_JOIN_KEYS = ("other", "tile", "page")


def watched_pairs(watchlists: DataFrame) -> DataFrame:
    """Return the distinct pairs of stocks that share a watchlist, with `stock_a` < `stock_b`."""
    entries = watchlist_entries(watchlists)
    return (
        self_join_pairs(entries, ["watchlist_id"])
        .selectExpr("a.stock AS stock_a", "b.stock AS stock_b")
        .distinct()
    )


def align_pairs(
    pairs: DataFrame, series: DataFrame, value_col: str, max_lag: int = 0
) -> DataFrame:
    """Align `value_col` of `stock_a` at each `time_bucket` (`x`) with that of `stock_b` `lag` buckets later (`y`).

    Pages of each pair's sparser stock are joined to those of the other stock and exploded only after the join.
    Individual matches are never shuffled, and a downstream aggregation by pair combines them map-side. Cost
    scales with the shorter series, and stocks that appear in many pairs are salted by `tile` to limit skew.
    """
    return (
        _join_pair_pages(
            pairs,
            _build_pages(
                _assign_overlapping_pages(series, max_lag),
                value_col,
                PAGE_BUCKETS + max_lag,
            ),
        )
        .select("*", F.posexplode("slots").alias("place", "slot"))
        .filter(f"slot >= 0 AND slot < {PAGE_BUCKETS}")
        .withColumns(
            {
                "time_bucket": F.expr(f"page * {PAGE_BUCKETS} + slot"),
                "value": F.get("values", "place"),
            }
        )
        .withColumn("shift", F.expr(f"explode(sequence({-max_lag}, {max_lag}))"))
        .withColumn(
            "other_place", F.expr("int(array_position(other_slots, slot + shift)) - 1")
        )
        .filter("other_place >= 0")
        .withColumn("other_value", F.get("other_values", "other_place"))
        .selectExpr(
            *_to_pair_order(("stock", "other"), PAIR_KEYS),
            "if(from_a, time_bucket, time_bucket + shift) AS time_bucket",
            "if(from_a, shift, -shift) AS lag",
            *_to_pair_order(("value", "other_value"), "xy"),
        )
    )


def correlations(
    aligned: DataFrame, keys: list[str], min_buckets: int = MIN_BUCKETS
) -> DataFrame:
    """Compute `rows_used`, Pearson's `r` and the rounded `correlation` per group with at least `min_buckets` rows."""
    return (
        aligned.groupBy(keys)
        .agg(F.count("*").alias("rows_used"), pearson("x", "y").alias("r"))
        .filter(f"rows_used >= {min_buckets}")
        .withColumn("correlation", round_half_up("r"))
    )


def daily_correlation(
    ticks: DataFrame, pairs: DataFrame, bucket_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute each pair's price correlation per UTC date, along with the value from its previous reported date.

    Each page holds one date, so the correlation is computed within the join partition with no further
    shuffle of partial aggregates.
    """
    slots_per_day = -(-DAY // bucket_seconds)
    bucket = F.col("time_bucket")
    page_cols = {
        "page": trade_date(F.timestamp_seconds(bucket * bucket_seconds)),
        "slot": F.pmod(bucket, slots_per_day),
    }
    daily_pages = _build_pages(
        period_prices(ticks, bucket_seconds).withColumns(page_cols),
        "avg_price",
        slots_per_day,
    )
    aligned = (
        _join_pair_pages(pairs, daily_pages.filter(F.size("slots") >= MIN_BUCKETS))
        .select("*", F.posexplode("slots").alias("place", "slot"))
        .withColumn("other_place", F.expr("int(array_position(other_slots, slot)) - 1"))
        .filter("other_place >= 0")
        .withColumns(
            {
                "value": F.get("values", "place"),
                "other_value": F.get("other_values", "other_place"),
            }
        )
        .selectExpr(
            *_PAGE_JOIN_KEYS,
            "stock",
            "from_a",
            *_to_pair_order(("value", "other_value"), "xy"),
        )
    )
    daily = correlations(aligned, [*_PAGE_JOIN_KEYS, "stock", "from_a"]).selectExpr(
        *_to_pair_order(("stock", "other"), PAIR_KEYS),
        "page AS trade_date",
        "rows_used",
        "correlation",
    )
    previous_correlation = F.lag("correlation").over(
        Window.partitionBy(*PAIR_KEYS).orderBy("trade_date")
    )
    return daily.withColumn("previous_correlation", previous_correlation)


def lead_lag(
    ticks: DataFrame,
    pairs: DataFrame,
    bucket_seconds: int = 30 * MINUTE,
    max_lag: int = 2,
) -> DataFrame:
    """Compute the cross-correlation of price changes at each lag. A peak at a positive lag means `stock_a` leads."""
    aligned = align_pairs(
        pairs, period_changes(ticks, bucket_seconds), "change", max_lag
    )
    return (
        correlations(aligned, [*PAIR_KEYS, "lag"])
        .drop("r")
        .withColumnRenamed("lag", "lag_buckets")
    )


def most_correlated_leader(
    ticks: DataFrame, num_leaders: int = LEADERS, bucket_seconds: int = HOUR
) -> DataFrame:
    """For each stock, find which of the most active stocks has the highest absolute price correlation with it."""
    prices = materialize(period_prices(ticks, bucket_seconds))
    leader_prices = filter_by_symbols(
        prices, busiest_stocks(prices, num_leaders, weight="tick_count")
    )
    aligned = lookup_join(
        prices.selectExpr("stock", "time_bucket", "avg_price AS x"),
        leader_prices.selectExpr("stock AS leader", "time_bucket", "avg_price AS y"),
        ["time_bucket"],
    )
    candidates = correlations(
        aligned.filter("stock != leader"), ["stock", "leader"]
    ).filter("r IS NOT NULL")
    return top_k(
        candidates, ["stock"], [F.abs("correlation").desc(), "leader"], 1
    ).drop("r", "rank")


def _join_pair_pages(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each page of a pair's sparser `stock` to the same page of the `other` stock.

    The result is partitioned by `_PAGE_JOIN_KEYS`. `from_a` is true when the sparser stock is `stock_a`.
    """
    pages = materialize(pages)
    series_sizes = materialize(pages.groupBy("stock").agg(F.sum(F.size("slots"))))
    directed_pairs = materialize(
        pairs.join(series_sizes.toDF("stock_a", "size_a"), "stock_a")
        .join(series_sizes.toDF("stock_b", "size_b"), "stock_b")
        .selectExpr(
            "size_a <= size_b AS from_a",
            "if(size_a <= size_b, stock_a, stock_b) AS stock",
            "if(size_a <= size_b, stock_b, stock_a) AS other",
            "least(size_a, size_b) AS size",
        )
    )
    num_partitions = sizing.partitions_for(
        pages.sparkSession,
        directed_pairs.agg(F.sum("size")).first()[0],
        VALUES_PER_TASK,
    )
    salt_counts = store(
        directed_pairs.groupBy("other").agg(
            F.ceil(F.count("*") / TARGETS_PER_TILE).alias("tiles")
        )
    )
    salted_pairs = lookup_join(directed_pairs, salt_counts, ["other"]).withColumn(
        "tile", F.expr("pmod(xxhash64(stock), tiles)")
    )
    sparse_pages = fan_out_join(
        pages, salted_pairs.drop("size", "tiles"), ["stock"], num_partitions
    )
    other_pages = lookup_join(
        pages.toDF("other", "page", "other_slots", "other_values"),
        salt_counts,
        ["other"],
    )
    other_pages = other_pages.withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    ).drop("tiles")
    return sparse_pages.repartition(num_partitions, *_PAGE_JOIN_KEYS).join(
        other_pages.repartition(num_partitions, *_PAGE_JOIN_KEYS).hint("merge"),
        list(_PAGE_JOIN_KEYS),
    )


def _to_pair_order(columns: Sequence[str], aliases: Sequence[str]) -> list[str]:
    """Build SQL expressions that reorder `columns` from (sparser, other) to (`stock_a`, `stock_b`) as `aliases`."""
    return [
        f"if(from_a, {col}, {other_col}) AS {alias}"
        for col, other_col, alias in zip(columns, reversed(columns), aliases)
    ]


def _assign_overlapping_pages(series: DataFrame, overlap: int) -> DataFrame:
    """Assign each bucket a `page` and a `slot` within it. Pages also include `overlap` buckets on either side."""
    first_page, last_page = (
        f"floor((time_bucket + {offset}) / {PAGE_BUCKETS})"
        for offset in (-overlap, overlap)
    )
    paged = series.withColumn(
        "page", F.expr(f"explode(sequence({first_page}, {last_page}))")
    )
    return paged.withColumn("slot", F.expr(f"time_bucket - page * {PAGE_BUCKETS}"))


def _build_pages(points: DataFrame, value_col: str, slot_limit: int) -> DataFrame:
    """Collect points into `slots` and `values` arrays per `stock` and `page`, sorted by slot.

    All slots must be below `slot_limit`. The partition count is set explicitly because Spark would size
    partitions by shuffle bytes, which are only a fraction of the memory needed to sort the points.
    """
    num_partitions = sizing.partitions_for(
        points.sparkSession, sizing.source_bytes(points), SOURCE_BYTES_PER_TASK
    )
    slot = F.col("slot").cast("short" if slot_limit < 2**15 else "int")
    return (
        points.select("stock", "page", slot, F.col(value_col).alias("value"))
        .repartition(num_partitions, "stock", "page")
        .groupBy("stock", "page")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "value"))).alias("points"))
        .selectExpr("stock", "page", "points.slot AS slots", "points.value AS values")
    )
