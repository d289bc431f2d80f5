"""Approximate aggregates from mergeable sketches, whose size does not grow with the number of ticks."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.times import DAY, HOUR, period, trade_date
from tickwright.operators.descriptive import PERCENTILES

# A KLL sketch of this size has a rank error of about 0.5%, however many sketches are merged.
QUANTILE_SKETCH_SIZE = 600

# A theta sketch counts exactly up to 2**14 stocks, and with a standard error of 0.8% beyond.
DISTINCT_SKETCH_BITS = 14


def daily_price_sketches(ticks: DataFrame, *extra: Column) -> DataFrame:
    """Compute `tick_count` and a quantile `sketch` of prices per stock and UTC date."""
    return ticks.groupBy("stock", trade_date().alias("trade_date")).agg(
        F.count("*").alias("tick_count"),
        F.kll_sketch_agg_double("price", QUANTILE_SKETCH_SIZE).alias("sketch"),
        *extra,
    )


def percentile_rollup(
    daily_sketches: DataFrame, probabilities: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Roll up daily sketches into percentiles for each week (labeled by its Monday) and for the period ALL."""
    week_start = F.date_sub("trade_date", F.weekday("trade_date")).cast("string")
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(probabilities.values()))
    )
    return (
        daily_sketches.withColumn(
            "period", F.explode(F.array(week_start, F.lit("ALL")))
        )
        .groupBy("stock", "period")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            *(
                F.get(quantiles, index).alias(name)
                for index, name in enumerate(probabilities)
            ),
        )
    )


def active_stocks(ticks: DataFrame) -> DataFrame:
    """Compute the exact tick count and approximate distinct stock count per HOUR, per DAY and over ALL time.

    Ticks are sketched once, by hour; the coarser grains are unions of those sketches.
    """
    hourly = ticks.groupBy(
        period("ts", HOUR).alias("hour"), period("ts", DAY).alias("day")
    ).agg(
        F.count("*").alias("tick_count"),
        F.theta_sketch_agg("stock", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    grains = "stack(3, 'HOUR', hour, 'DAY', day, 'ALL', 0L) AS (grain, time_bucket)"
    return (
        hourly.selectExpr(grains, "tick_count", "sketch")
        .groupBy("grain", "time_bucket")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
            ).alias("active_stocks"),
        )
    )


def heavy_hitter_stocks(
    ticks: DataFrame, share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find the stocks with at least `share` of a UTC date's ticks, using a frequent-items sketch.

    Counts are accurate to within `max_error` times the date's tick count. There are no false negatives, and no
    stock is reported with a share below `share - 2 * max_error`.
    """
    cutoff = share - max_error
    # The sketch's error is at most 3.5 / max_items_tracked of all ticks.
    k = ceil(1 / (cutoff - max_error))
    max_items_tracked = ceil(3.5 / max_error)
    return (
        ticks.groupBy(trade_date().alias("trade_date"))
        .agg(
            F.count("*").alias("day_ticks"),
            F.expr(f"approx_top_k(stock, {k}, {max_items_tracked}) AS top"),
        )
        .select(
            "trade_date", "day_ticks", F.inline("top").alias("stock", "estimated_ticks")
        )
        .filter(F.col("estimated_ticks") >= F.col("day_ticks") * cutoff)
        .select("trade_date", "stock", "day_ticks", "estimated_ticks")
    )
