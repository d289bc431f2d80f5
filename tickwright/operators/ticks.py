"""Operators for filtering, counting and indexing ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.numeric import is_finite
from tickwright.functions.order import TICK_ORDER, SortColumns, last_by
from tickwright.functions.times import ts_us
from tickwright.plans import measures
from tickwright.plans.joins import lookup_join
from tickwright.plans.ranking import top_k
from tickwright.plans.scratch import materialize
from tickwright.plans.series import Series

# Size of the recent-tick window, and the minimum number of ticks per stock for each analysis.
RECENT_TICKS = 20
MIN_TREND_TICKS = 5
MIN_FORECAST_TICKS = 10

LEADERS = 7


def is_valid() -> Column:
    """Return the predicate for a valid tick: a non-empty stock, a finite price and a non-null timestamp."""
    return F.expr("stock != '' AND ts IS NOT NULL") & is_finite("price")


def valid_ticks(rows: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to valid ticks."""
    return rows.filter(is_valid())


def invalid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that `valid_ticks` rejects."""
    return rows.filter(~is_valid().eqNullSafe(True))


def filter_by_symbols(ticks: DataFrame, stocks: Sequence[str]) -> DataFrame:
    """Filter ticks to a short list of stocks. The predicate is pushed down to the file scan."""
    return ticks.filter(F.col("stock").isin(list(stocks)))


def watched_ticks(ticks: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Filter ticks to stocks on any watchlist, without duplicating those on several lists."""
    watched_stocks = watchlists.select("stock").distinct()
    return lookup_join(ticks, watched_stocks, ["stock"], "left_semi").select(
        ticks.columns
    )


def watchlist_entries(watchlists: DataFrame) -> DataFrame:
    """Return the distinct watchlist entries that have a non-empty stock."""
    return watchlists.select("watchlist_id", "stock").filter("stock != ''").distinct()


def join_watchlists(per_stock: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Join a table with one row per stock to every watchlist containing that stock, adding `watchlist_id`."""
    return lookup_join(watchlist_entries(watchlists), per_stock, ["stock"])


def watch_counts(watchlists: DataFrame) -> DataFrame:
    """Count the watchlists containing each watched stock, as `lists`."""
    return (
        watchlist_entries(watchlists).groupBy("stock").agg(F.count("*").alias("lists"))
    )


def symbols(ticks: DataFrame) -> DataFrame:
    """Return the distinct stock symbols."""
    return ticks.select("stock").distinct()


def busiest_stocks(
    ticks: DataFrame, n: int = LEADERS, weight: str | None = None
) -> list[str]:
    """Return the symbols of the top `n` stocks by tick count, in descending order.

    For pre-aggregated input, `weight` names the column that holds each row's tick count.
    """
    counts = ticks.groupBy("stock").agg(
        (F.sum(weight) if weight else F.count("*")).alias("ticks")
    )
    return [row["stock"] for row in counts.orderBy(F.desc("ticks"), "stock").take(n)]


def tick_counts(rows: DataFrame) -> DataFrame:
    """Count raw rows and valid ticks per stock in unvalidated input, and flag which analyses have enough data."""
    counts = materialize(
        rows.filter("stock != ''")
        .groupBy("stock")
        .agg(F.count("*").alias("raw_rows"), F.count_if(is_valid()).alias("tick_count"))
    )
    return counts.withColumns(
        {
            "total_ticks": counts.agg(F.sum("tick_count")).scalar(),
            "trend_ready": F.col("tick_count") >= MIN_TREND_TICKS,
            "forecast_ready": F.col("tick_count") >= MIN_FORECAST_TICKS,
        }
    )


def checksum() -> Column:
    """Return an aggregate checksum of a group's ticks that is additive across groups."""
    return F.sum(F.xxhash64("seq", "stock", "price", "ts").cast("decimal(28,0)")).alias(
        "checksum"
    )


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks on stock, price and timestamp, keeping the first to arrive and counting its `copies`."""
    deduplicated = ticks.groupBy("stock", "price", "ts").agg(
        F.min("seq").alias("seq"), F.count("*").alias("copies")
    )
    return deduplicated.select("seq", "stock", "price", "ts", "copies")


def with_tick_index(
    ticks: DataFrame, order: SortColumns = TICK_ORDER, size: str | None = None
) -> DataFrame:
    """Add a zero-based `tick_index` per stock, and optionally the stock's tick count in a column named by `size`."""
    overall = {size: measures.count()} if size else None
    return (
        Series.of(ticks, order=order)
        .scan(before={"tick_index": measures.count()}, overall=overall)
        .rows
    )


def recent_ticks(
    ticks: DataFrame, n: int = RECENT_TICKS, order: SortColumns = TICK_ORDER
) -> DataFrame:
    """Return one row per stock, with its latest `n` ticks in the array `recent`, oldest first."""
    latest = top_k(ticks, ["stock"], [F.desc(name) for name in order], n)
    tick_struct = F.struct(*dict.fromkeys([*order, "price"]))
    return latest.groupBy("stock").agg(
        F.sort_array(F.collect_list(tick_struct)).alias("recent")
    )


def last_n(ticks: DataFrame, n: int = RECENT_TICKS) -> DataFrame:
    """Return the latest `n` ticks of each stock, with `recent_index` starting at 0 for the oldest."""
    exploded = recent_ticks(ticks, n).select(
        "stock", F.posexplode("recent").alias("recent_index", "tick")
    )
    return exploded.select("stock", "recent_index", "tick.*")


def latest_price(ticks: DataFrame) -> DataFrame:
    """Return each stock's latest tick and its age in microseconds relative to the latest tick of any stock."""
    latest = materialize(
        ticks.groupBy("stock").agg(
            last_by("seq").alias("seq"),
            last_by("price").alias("current_price"),
            ts_us(F.max("ts")),
        )
    )
    return latest.withColumn(
        "age_us", latest.agg(F.max("ts_us")).scalar() - F.col("ts_us")
    )
