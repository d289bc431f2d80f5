"""Resample irregular ticks into fixed-width time buckets."""

from collections.abc import Mapping, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.numeric import MILLIONTHS, millionths
from tickwright.functions.order import first_by, last_by
from tickwright.functions.times import DAY, HOUR, MINUTE, period, time_bucket
from tickwright.plans.joins import lookup_join
from tickwright.plans.ranking import dense_index_values
from tickwright.plans.scratch import materialize

BUCKET_SECONDS = 5
GRID_SECONDS = 5 * MINUTE
BAR_WIDTHS = (MINUTE, HOUR, DAY)


def mean_price() -> Column:
    """Return a mean price aggregate, summed in fixed point so the result is independent of row order."""
    return F.sum(millionths("price")) / (F.count("*") * MILLIONTHS)


def bucket_prices(ticks: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Compute `tick_count` and `avg_price` per stock and non-empty `time_bucket`."""
    return _mean_price_by_bucket(ticks, time_bucket("ts", seconds))


def period_prices(ticks: DataFrame, seconds: int) -> DataFrame:
    """Compute `bucket_prices` over clock periods, whose indices are floored rather than truncated toward zero."""
    return _mean_price_by_bucket(ticks, period("ts", seconds))


def period_changes(ticks: DataFrame, seconds: int) -> DataFrame:
    """Compute each stock's mean price `change` between consecutive periods that both have ticks."""
    window = Window.partitionBy("stock").orderBy("time_bucket")
    is_consecutive = F.lag("time_bucket").over(window) == F.col("time_bucket") - 1
    change = F.when(
        is_consecutive, F.col("avg_price") - F.lag("avg_price").over(window)
    )
    changes = period_prices(ticks, seconds).select(
        "stock", "time_bucket", change.alias("change")
    )
    return changes.filter("change IS NOT NULL")


def price_matrix(
    ticks: DataFrame,
    columns: Mapping[str, str | None] | Sequence[str],
    seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Pivot a small set of stocks to one row per bucket, with `is_complete` set when all have a price.

    `columns` is a list of stocks or a mapping from column name to stock. A None value yields a null column.
    """
    stock_by_column = (
        dict(columns)
        if isinstance(columns, Mapping)
        else {stock: stock for stock in columns}
    )
    stocks = sorted({stock for stock in stock_by_column.values() if stock is not None})
    stock, price = F.col("stock"), F.col("avg_price")
    return (
        bucket_prices(ticks.filter(stock.isin(stocks)), seconds)
        .groupBy("time_bucket")
        .agg(
            *(
                F.max(F.when(stock == symbol, price)).alias(name)
                for name, symbol in stock_by_column.items()
            ),
            (F.count("*") == len(stocks)).alias("is_complete"),
        )
    )


def filled_bucket_prices(ticks: DataFrame, seconds: int = GRID_SECONDS) -> DataFrame:
    """Forward-fill each stock's prices between its first and last bucket.

    The grid contains every bucket in which any stock has ticks. Gaps take the `price` of the stock's most
    recent observed bucket, `source_bucket`. Each observed bucket is exploded into only the grid slots it
    fills, which avoids a cross join of stocks and buckets.
    """
    buckets = materialize(bucket_prices(ticks, seconds))
    grid = dense_index_values(buckets, "time_bucket", "slot")
    next_slot = F.lead("slot").over(Window.partitionBy("stock").orderBy("slot"))
    filled = (
        lookup_join(buckets, grid, ["time_bucket"])
        .withColumn("last_slot", F.coalesce(next_slot - 1, "slot"))
        .selectExpr(
            "stock",
            "tick_count",
            "time_bucket AS source_bucket",
            "avg_price AS price",
            "explode(sequence(slot, last_slot)) AS slot",
        )
    )
    return lookup_join(filled, grid, ["slot"]).selectExpr(
        "stock",
        "time_bucket",
        "if(time_bucket = source_bucket, tick_count, 0) AS tick_count",
        "source_bucket",
        "price",
    )


def price_bars(ticks: DataFrame, widths: Sequence[int] = BAR_WIDTHS) -> DataFrame:
    """Compute open, high, low and close (OHLC) bars for each width in seconds.

    Ticks are aggregated once at the greatest common divisor of the widths, then rolled up to each width.
    """
    base_width = gcd(*widths)
    base_bars = ticks.groupBy("stock", time_bucket("ts", base_width).alias("step")).agg(
        first_by("price").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        last_by("price").alias("close_price"),
        F.sum(millionths("price")).alias("total"),
        F.count("*").alias("tick_count"),
    )
    return (
        base_bars.withColumn("width_seconds", F.explode(F.lit(list(widths))))
        .groupBy(
            "width_seconds",
            "stock",
            F.expr(f"step * {base_width} div width_seconds").alias("time_bucket"),
        )
        .agg(
            F.min_by("open_price", "step").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "step").alias("close_price"),
            (F.sum("total") / (F.sum("tick_count") * MILLIONTHS)).alias("avg_price"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def _mean_price_by_bucket(ticks: DataFrame, bucket: Column) -> DataFrame:
    return ticks.groupBy(bucket.alias("time_bucket"), "stock").agg(
        F.count("*").alias("tick_count"), mean_price().alias("avg_price")
    )
