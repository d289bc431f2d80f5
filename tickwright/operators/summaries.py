"""Mergeable tick summaries, from which the live statistics and the bands are derived.

A summary has the unrounded columns `moments`, `low`, `high` and `last_price`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions import moments
from tickwright.functions.numeric import ColumnOrName, round_half_up
from tickwright.functions.order import TICK_ORDER, SortColumns, last_by

SUMMARY_COLUMNS = ("moments", "low", "high", "last_price")
SCHEMA = f"stock string, moments {moments.SCHEMA}, low double, high double, last_price double"


def summarize(
    ticks: DataFrame,
    keys: Sequence[ColumnOrName] = ("stock",),
    order: SortColumns = TICK_ORDER,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate batch or streaming ticks into one summary per group, plus any `extra` aggregates."""
    return ticks.groupBy(*keys).agg(
        moments.of("price").alias("moments"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        last_by("price", order).alias("last_price"),
        *extra,
    )


def with_earlier_prefix(
    summaries: DataFrame, keys: Sequence[str] = ("stock",)
) -> DataFrame:
    """Prefix the summary columns with `earlier_` so that they can be joined to later data."""
    return summaries.selectExpr(
        *keys, *(f"{name} AS earlier_{name}" for name in SUMMARY_COLUMNS)
    )


def merge_summaries(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str] = ("stock",)
) -> DataFrame:
    """Merge the earlier and later summaries for each key in `later`."""
    merged = later.join(
        with_earlier_prefix(earlier, keys), list(keys), "left"
    ).withColumns(
        {
            "moments": moments.merge_moments("earlier_moments", "moments"),
            "low": F.least("earlier_low", "low"),
            "high": F.greatest("earlier_high", "high"),
        }
    )
    return merged.select(later.columns)


def cumulative_summaries(ticks: DataFrame, period_col: str) -> DataFrame:
    """Compute each stock's cumulative summary through every period in which it has ticks.

    The window has one row per period, so its size is bounded by the number of periods, not by tick volume.
    """
    window = Window.partitionBy("stock").orderBy(period_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return summarize(ticks, ["stock", period_col]).withColumns(
        {
            "moments": moments.cumulative_moments("moments", window),
            "low": F.min("low").over(cumulative_window),
            "high": F.max("high").over(cumulative_window),
        }
    )


def finalize_stats(summaries: DataFrame) -> DataFrame:
    """Replace the summary columns with the rounded statistics that all signals are derived from."""
    # Sums of huge prices lose precision or overflow. Clamp the mean to [low, high], which is exact for a constant price.
    mean = F.least(F.greatest(moments.mean("moments"), "low"), "high")
    return summaries.withColumns(
        {
            "avg_price": round_half_up(mean),
            "max_price": round_half_up("high"),
            "min_price": round_half_up("low"),
            "total_ticks": F.col("moments.n"),
            "volatility": moments.rounded_std("moments"),
            "current_price": round_half_up("last_price"),
        }
    ).drop(*SUMMARY_COLUMNS)


def running_stats(
    ticks: DataFrame,
    keys: Sequence[ColumnOrName] = ("stock",),
    order: SortColumns = TICK_ORDER,
) -> DataFrame:
    """Compute each group's count and its rounded mean, min, max, sample standard deviation and last price."""
    return finalize_stats(summarize(ticks, keys, order))
