"""Trend labels from the least-squares slope of a stock's recent ticks."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions import signals
from tickwright.functions.numeric import millionths, round_half_up
from tickwright.functions.order import TICK_ORDER, SortColumns
from tickwright.functions.signals import SLOPE_THRESHOLD
from tickwright.operators.live import live_stats
from tickwright.operators.ticks import MIN_TREND_TICKS, RECENT_TICKS, recent_ticks
from tickwright.plans.series import Series

TREND_COLUMNS = (
    "trend",
    "slope",
    "recent_ticks",
    "first_price",
    "last_price",
    "pct_change",
)


def with_trend(
    recent: DataFrame,
    threshold: float = SLOPE_THRESHOLD,
    min_ticks: int = MIN_TREND_TICKS,
) -> DataFrame:
    """Add `TREND_COLUMNS` to rows whose array `recent` holds a stock's latest ticks, oldest first."""
    tick_count = F.size("recent").cast("long")
    reversed_prices = F.transform(F.reverse("recent.price"), millionths)
    age_weighted_prices = F.transform(reversed_prices, lambda price, age: price * age)
    has_min_ticks = tick_count >= min_ticks
    with_slope = recent.withColumns(
        {
            "recent_ticks": tick_count,
            "slope": signals.tick_slope(
                tick_count,
                _array_sum(reversed_prices),
                _array_sum(age_weighted_prices),
                min_ticks,
            ),
            "first_price": F.when(
                has_min_ticks, round_half_up(F.expr("recent[0].price"))
            ),
            "last_price": F.when(
                has_min_ticks, round_half_up(F.expr("element_at(recent, -1).price"))
            ),
        }
    )
    return with_slope.withColumns(
        {
            "trend": signals.slope_trend("slope", threshold),
            "pct_change": F.when(
                has_min_ticks, signals.pct_change("first_price", "last_price")
            ),
        }
    )


def trend(
    ticks: DataFrame,
    n: int = RECENT_TICKS,
    threshold: float = SLOPE_THRESHOLD,
    min_ticks: int = MIN_TREND_TICKS,
    order: SortColumns = TICK_ORDER,
) -> DataFrame:
    """Compute each stock's trend, slope and price change over its last `n` ticks.

    A stock with fewer than `min_ticks` ticks is labeled sideways, with slope 0 and null prices.
    """
    return with_trend(recent_ticks(ticks, n, order), threshold, min_ticks).select(
        "stock", *TREND_COLUMNS
    )


def trend_changes(
    ticks: DataFrame,
    n: int = RECENT_TICKS,
    threshold: float = SLOPE_THRESHOLD,
    min_ticks: int = MIN_TREND_TICKS,
) -> DataFrame:
    """Return the ticks at which the rolling trend changes, with `slope`, `trend` and `previous_trend`."""

    def add_trend_labels(rows: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_prices = {
            f"age_{age}": F.lag("units", age, 0.0).over(window) for age in range(n)
        }
        price_sum = F.expr(" + ".join(lagged_prices))
        age_weighted_sum = F.expr(
            " + ".join(f"{age} * {name}" for age, name in enumerate(lagged_prices))
        )
        return (
            rows.withColumn("units", millionths("price"))
            .withColumns(
                {
                    **lagged_prices,
                    "seen": F.least(F.row_number().over(window), F.lit(n)),
                }
            )
            .withColumn(
                "slope",
                signals.tick_slope(
                    F.col("seen"), price_sum, age_weighted_sum, min_ticks
                ),
            )
            .withColumn("trend", signals.slope_trend("slope", threshold))
            .withColumn("previous_trend", F.lag("trend").over(window))
            .drop("units", "seen", *lagged_prices)
        )

    return (
        Series.of(ticks)
        .sliding(add_trend_labels, before=n)
        .rows.filter("trend != previous_trend")
    )


def label_agreement(ticks: DataFrame) -> DataFrame:
    """Count the stocks and ticks for each combination of momentum trend and slope trend."""
    momentum_trends = live_stats(ticks).selectExpr(
        "stock", "total_ticks", "trend AS momentum_trend"
    )
    slope_trends = with_trend(recent_ticks(ticks)).selectExpr(
        "stock", "trend AS slope_trend"
    )
    return (
        momentum_trends.join(slope_trends, "stock")
        .groupBy("momentum_trend", "slope_trend")
        .agg(
            F.count("*").alias("stock_count"), F.sum("total_ticks").alias("tick_count")
        )
        .withColumn("agrees", F.expr("momentum_trend = slope_trend"))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
