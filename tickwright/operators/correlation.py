"""Pairwise correlation within stock lists, over the time buckets in which every member traded.

A list's members are its distinct stocks that have ticks. A bucket is excluded if any member is missing
from it, so most lists have little or no overlap. The overlap is therefore computed first, by intersecting
bitmaps of 64 buckets per word, and prices are joined only for the shared buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions import signals
from tickwright.functions.numeric import round_half_up
from tickwright.functions.times import DAY, HOUR, MINUTE, time_bucket, trade_date
from tickwright.operators.buckets import BUCKET_SECONDS, bucket_prices
from tickwright.operators.ticks import filter_by_symbols, symbols, watchlist_entries
from tickwright.plans import sizing
from tickwright.plans.joins import fan_out_join, lookup_join, prefilter_by_keys
from tickwright.plans.scratch import materialize, store
from tickwright.schemas import REPORT_PAIRS
from tickwright.sources.tables import empty_table

MIN_BUCKETS = 5
WIDTHS = (5, 10, 30, MINUTE, 5 * MINUTE, 15 * MINUTE, 30 * MINUTE, HOUR, 4 * HOUR, DAY)
COMPUTED = "computed"
INSUFFICIENT_OVERLAP = "insufficient_overlap"
PAIR_SEPARATOR = "↔"

# A series with a range below this threshold is treated as constant, so its correlation is undefined.
MIN_RANGE = 1e-9

# Approximate maximum number of bitmap words per task.
WORDS_PER_TASK = 2**21


def pearson(x: str, y: str) -> Column:
    """Return a Pearson's r aggregate that is null for constant input, where the built-in `corr` would fail."""
    both_vary = (
        f"max({x}) - min({x}) >= {MIN_RANGE} AND max({y}) - min({y}) >= {MIN_RANGE}"
    )
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return F.expr(f"if({both_vary}, {r}, NULL)")


def self_join_pairs(df: DataFrame, on: list[str]) -> DataFrame:
    """Self-join on the keys in `on`, returning each unordered stock pair once as structs `a` and `b`.

    Intended for results that need every pair in a list. Large lists use a tiled join.
    """
    payload = F.struct(*(name for name in df.columns if name not in on))
    left, right = (df.select(*on, payload.alias(side)) for side in "ab")
    return fan_out_join(left, right, on).filter("a.stock < b.stock")


@dataclass(frozen=True)
class CorrelationResult:
    """Status and pairwise correlations for lists of stocks.

    Attributes:
        status: One row per list with `member_count`, the number of complete buckets (`rows_used`) and
            `status`, which is null for lists with fewer than two members.
        pairs: The correlation of each pair of members, for lists whose status is `COMPUTED`.
    """

    status: DataFrame
    pairs: DataFrame


def correlation_status(
    ticks: DataFrame,
    watchlists: DataFrame,
    seconds: int = BUCKET_SECONDS,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Return each watchlist's correlation status and its member with the fewest non-empty buckets."""
    sizes, shared = _watchlist_overlap(ticks, watchlists, seconds)
    return _watchlist_status(watchlists, sizes, shared, min_buckets)


def correlate(
    ticks: DataFrame,
    watchlists: DataFrame,
    seconds: int = BUCKET_SECONDS,
    min_buckets: int = MIN_BUCKETS,
) -> CorrelationResult:
    """Compute pairwise bucket price correlations for watchlists with at least `min_buckets` complete buckets."""
    sizes, shared = _watchlist_overlap(ticks, watchlists, seconds)
    shared = materialize(shared)
    overlap = shared.filter("member_count >= 2")
    eligible_lists = _count_shared_buckets(overlap).filter(
        f"rows_used >= {min_buckets}"
    )
    entries = materialize(
        watchlist_entries(watchlists).join(eligible_lists, "watchlist_id", "left_semi")
    )
    bucket_masks = materialize(
        fan_out_join(overlap.drop("member_count"), entries, ["watchlist_id"])
    )
    price_arrays = _prices_per_bitmap_word(
        bucket_prices(prefilter_by_keys(ticks, entries, ["stock"]), seconds),
        bucket_masks,
    )
    price_pairs = (
        self_join_pairs(materialize(price_arrays), ["watchlist_id", "word"])
        .select("*", F.posexplode("a.prices").alias("place", "x"))
        .withColumn("y", F.get("b.prices", "place"))
    )
    return CorrelationResult(
        _watchlist_status(watchlists, sizes, shared, min_buckets),
        _correlated(price_pairs, ["watchlist_id"]),
    )


def complete_buckets(prices: DataFrame, stock_count: int) -> DataFrame:
    """Return each `time_bucket` that has a price row for all `stock_count` stocks."""
    return (
        prices.groupBy("time_bucket")
        .count()
        .filter(f"count = {stock_count}")
        .drop("count")
    )


def correlate_all(
    ticks: DataFrame,
    seconds: int = BUCKET_SECONDS,
    min_buckets: int = MIN_BUCKETS,
    census: tuple[int, str] | None = None,
) -> CorrelationResult:
    """Correlate all stocks as one list, like `correlate` but with a single status row.

    A complete bucket must include the stock with the fewest ticks, so only ticks in that stock's buckets are
    shuffled. Pass `census` as `(stock_count, rarest_stock)`, if known, to save a scan.
    """
    bucket = time_bucket("ts", seconds).alias("time_bucket")
    stock_count, rarest_stock = (
        census
        or ticks.groupBy("stock")
        .count()
        .agg(F.count("*"), F.min_by("stock", "count"))
        .first()
    )
    candidate_buckets = (
        filter_by_symbols(ticks, [rarest_stock]).select(bucket).distinct()
    )
    candidate_ticks = lookup_join(
        ticks.select("*", bucket), candidate_buckets, ["time_bucket"], "left_semi"
    )
    return _correlate_single_list(
        materialize(bucket_prices(candidate_ticks, seconds)), stock_count, min_buckets
    )


def correlate_stocks(
    ticks: DataFrame,
    stocks: Sequence[str],
    seconds: int = BUCKET_SECONDS,
    min_buckets: int = MIN_BUCKETS,
) -> CorrelationResult:
    """Correlate a small set of stocks like `correlate_all`, in a single scan, ignoring those without ticks."""
    prices = materialize(bucket_prices(filter_by_symbols(ticks, stocks), seconds))
    return _correlate_single_list(prices, symbols(prices).count(), min_buckets)


def correlate_through_dates(
    ticks: DataFrame,
    members: DataFrame,
    seconds: int = BUCKET_SECONDS,
    min_buckets: int = MIN_BUCKETS,
) -> CorrelationResult:
    """Correlate each run date's `members` (`run_date`, `stock`) over all ticks up to and including that date.

    Bucket prices are computed once for all dates. A bucket fans out only to dates whose member count is at most
    the bucket's stock count, which prunes nearly all buckets for large lists. Buckets must not span midnight.
    """
    if DAY % seconds:
        raise ValueError("The width of a bucket must divide a day.")
    sizes = materialize(
        members.groupBy("run_date").agg(F.count("*").alias("member_count"))
    )
    prices = materialize(
        bucket_prices(
            lookup_join(ticks, symbols(members), ["stock"], "left_semi"), seconds
        )
    )
    bucket_counts = prices.groupBy("time_bucket").count()
    bucket_date = trade_date(F.timestamp_seconds(F.col("time_bucket") * seconds))
    # The collected array stays small: it has one element per run date.
    bucket_runs = bucket_counts.withColumn(
        "runs", sizes.agg(F.collect_list(F.struct("*"))).scalar()
    )
    eligible_runs = F.filter(
        "runs",
        lambda run: (run.run_date >= bucket_date)
        & (run.member_count <= F.col("count")),
    )
    candidates = lookup_join(
        prices,
        bucket_runs.select("time_bucket", F.inline(eligible_runs)),
        ["time_bucket"],
    )
    member_prices = materialize(
        lookup_join(candidates, members, ["run_date", "stock"], "left_semi")
    )
    keys = ["run_date", "time_bucket"]
    shared_buckets = materialize(
        member_prices.groupBy(*keys, "member_count")
        .count()
        .filter("count = member_count")
        .select(keys)
    )
    overlap_counts = shared_buckets.groupBy("run_date").agg(
        F.count("*").alias("rows_used")
    )
    status = (
        sizes.join(overlap_counts, "run_date", "left")
        .fillna(0)
        .withColumn("status", _status_column(min_buckets))
    )
    pairs = _pairs(
        member_prices.join(shared_buckets, keys, "left_semi").drop("member_count"),
        ["run_date"],
    )
    return CorrelationResult(status, pairs.filter(f"rows_used >= {min_buckets}"))


def min_bucket_widths(
    ticks: DataFrame,
    watchlists: DataFrame,
    widths: Sequence[int] = WIDTHS,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Find the smallest bucket width in `widths`, if any, at which each watchlist can be correlated.

    Ticks are read once to build bitmaps at the widths' greatest common divisor. A stock's bitmap size is bounded
    by the date range, so one task derives all of its widths. The partition count scales with total bitmap size.
    """
    base_width = gcd(*widths)
    base_bitmaps = materialize(_watched_bitmaps(ticks, watchlists, base_width))
    num_partitions = sizing.partitions_for(
        ticks.sparkSession, base_bitmaps.count() * len(widths), WORDS_PER_TASK
    )
    base_buckets = _explode_bitmaps(
        base_bitmaps.repartition(num_partitions, "stock"), "fine"
    )
    buckets = base_buckets.withColumn("width_seconds", F.explode(F.lit(list(widths))))
    buckets = buckets.withColumn(
        "bucket", F.expr(f"fine div (width_seconds div {base_width})")
    )
    sizes, shared = _intersect_bitmaps(
        _build_bitmaps(buckets, "width_seconds"), watchlists, ["width_seconds"]
    )
    eligible_widths = _count_shared_buckets(shared, "width_seconds").filter(
        f"rows_used >= {min_buckets}"
    )
    min_widths = eligible_widths.groupBy("watchlist_id").agg(
        F.min(F.struct("width_seconds", "rows_used")).alias("best")
    )
    all_lists = (
        watchlists.select("watchlist_id")
        .distinct()
        .join(sizes, "watchlist_id", "left")
        .fillna(0)
    )
    return (
        all_lists.join(min_widths, "watchlist_id", "left")
        .withColumn("best", F.expr("if(member_count >= 2, best, NULL)"))
        .select("watchlist_id", "member_count", "best.*")
        .withColumn("status", _status_column(min_buckets))
    )


def _correlate_single_list(
    prices: DataFrame, stock_count: int, min_buckets: int
) -> CorrelationResult:
    spark = prices.sparkSession
    shared_buckets = store(complete_buckets(prices, stock_count))
    rows_used = shared_buckets.rows.count()
    counts = spark.sql(
        f"SELECT {stock_count}L AS member_count, {rows_used}L AS rows_used"
    )
    status = counts.withColumn("status", _status_column(min_buckets))
    if rows_used < min_buckets:
        return CorrelationResult(
            status, empty_table(spark, f"{REPORT_PAIRS}, rows_used bigint")
        )
    return CorrelationResult(
        status, _pairs(lookup_join(prices, shared_buckets, ["time_bucket"]), [])
    )


def _prices_per_bitmap_word(prices: DataFrame, bucket_masks: DataFrame) -> DataFrame:
    """Replace `bits` in each mask row (`stock`, `word`, `bits`) with the selected `prices`, in bucket order.

    Prices are shuffled as one array per row and exploded only for the pairwise aggregation.
    """
    keys = ["stock", "word"]
    combined_masks = bucket_masks.groupBy(keys).agg(F.bit_or("bits").alias("bits"))
    prices_by_word = (
        prices.selectExpr(
            "stock",
            "shiftright(time_bucket, 6) AS word",
            "int(time_bucket & 63) AS bit",
            "avg_price",
        )
        .join(combined_masks.hint("merge"), keys)
        .filter("getbit(bits, bit) = 1")
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list(F.struct("bit", "avg_price"))).alias("prices"))
    )
    selected_prices = F.expr(
        "filter(prices, price -> getbit(bits, price.bit) = 1).avg_price"
    )
    return (
        bucket_masks.join(prices_by_word.hint("merge"), keys)
        .withColumn("prices", selected_prices)
        .drop("bits")
    )


def _pairs(prices: DataFrame, keys: list[str]) -> DataFrame:
    price_pairs = self_join_pairs(
        materialize(prices.drop("tick_count")), [*keys, "time_bucket"]
    )
    return _correlated(
        price_pairs.selectExpr("*", "a.avg_price AS x", "b.avg_price AS y"), keys
    )


def _correlated(price_pairs: DataFrame, keys: list[str]) -> DataFrame:
    return (
        price_pairs.groupBy(
            *keys, F.col("a.stock").alias("stock_a"), F.col("b.stock").alias("stock_b")
        )
        .agg(pearson("x", "y").alias("r"), F.count("*").alias("buckets"))
        .withColumns(
            {
                "pair": F.concat_ws(PAIR_SEPARATOR, "stock_a", "stock_b"),
                "correlation": round_half_up("r"),
                **signals.correlation_labels("r"),
                "rows_used": F.col("buckets"),
            }
        )
        .drop("r", "buckets")
    )


def _watchlist_overlap(
    ticks: DataFrame, watchlists: DataFrame, seconds: int
) -> tuple[DataFrame, DataFrame]:
    return _intersect_bitmaps(
        _watched_bitmaps(ticks, watchlists, seconds), watchlists, []
    )


def _watched_bitmaps(
    ticks: DataFrame, watchlists: DataFrame, seconds: int
) -> DataFrame:
    return _build_bitmaps(
        prefilter_by_keys(ticks, watchlists, ["stock"]).withColumn(
            "bucket", time_bucket("ts", seconds)
        )
    )


def _build_bitmaps(buckets: DataFrame, *extra_keys: str) -> DataFrame:
    """Encode each stock's `bucket` values as 64-bit masks (`bits`) indexed by `word`."""
    grouped = buckets.groupBy(
        "stock", *extra_keys, F.shiftright("bucket", 6).alias("word")
    )
    return grouped.agg(F.expr("bit_or(shiftleft(1L, int(bucket & 63))) AS bits"))


def _explode_bitmaps(bitmaps: DataFrame, output_col: str) -> DataFrame:
    """Explode bitmaps into one row per set bit, with the bucket index in `output_col`."""
    set_bits = bitmaps.withColumn("bit", F.expr("explode(sequence(0, 63))")).filter(
        "getbit(bits, bit) = 1"
    )
    return set_bits.withColumn(output_col, F.expr("word * 64 + bit")).drop(
        "word", "bits", "bit"
    )


def _intersect_bitmaps(
    bitmaps: DataFrame, watchlists: DataFrame, extra_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each watchlist's size and sparsest member, and its bitmap intersection by `extra_keys` and `word`."""
    entries = watchlist_entries(watchlists)
    bitmaps = materialize(bitmaps)
    stock_coverage = bitmaps.groupBy("stock").agg(
        F.sum(F.bit_count("bits")).alias("buckets"), F.count("*").alias("words")
    )
    sizes = materialize(
        lookup_join(entries, stock_coverage, ["stock"])
        .groupBy("watchlist_id")
        .agg(
            F.count("*").alias("member_count"),
            F.expr("min(struct(buckets, stock)).stock AS sparsest_stock"),
            F.sum("words").alias("words"),
        )
    )
    keys = ["watchlist_id", *extra_keys, "word"]
    total_words = sizes.agg(F.sum("words")).first()[0]
    num_partitions = sizing.partitions_for(
        bitmaps.sparkSession, total_words, WORDS_PER_TASK
    )
    # Repartition first: a watchlist's members are spread across tasks, so map-side aggregation would waste memory.
    shared = (
        fan_out_join(bitmaps, entries, ["stock"], num_partitions)
        .repartition(num_partitions, *keys)
        .groupBy(keys)
        .agg(F.bit_and("bits").alias("bits"), F.count("*").alias("member_count"))
        .filter("bits != 0")
        .join(sizes, ["watchlist_id", "member_count"], "left_semi")
    )
    return sizes.drop("words"), shared


def _count_shared_buckets(shared: DataFrame, *extra_keys: str) -> DataFrame:
    return shared.groupBy("watchlist_id", *extra_keys).agg(
        F.sum(F.bit_count("bits")).alias("rows_used")
    )


def _status_column(min_buckets: int) -> Column:
    overlap_status = F.when(F.col("rows_used") >= min_buckets, COMPUTED).otherwise(
        INSUFFICIENT_OVERLAP
    )
    return F.when(F.col("member_count") >= 2, overlap_status)


def _watchlist_status(
    watchlists: DataFrame, sizes: DataFrame, shared: DataFrame, min_buckets: int
) -> DataFrame:
    return (
        watchlists.select("watchlist_id")
        .distinct()
        .join(sizes, "watchlist_id", "left")
        .join(_count_shared_buckets(shared), "watchlist_id", "left")
        .fillna(0, ["member_count", "rows_used"])
        .select(
            "watchlist_id",
            "member_count",
            "rows_used",
            _status_column(min_buckets).alias("status"),
            "sparsest_stock",
        )
    )
