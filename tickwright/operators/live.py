"""Live market view: per-stock signals and market-wide KPIs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions import signals
from tickwright.functions.order import TICK_ORDER, SortColumns
from tickwright.functions.times import HOUR, period
from tickwright.operators import summaries
from tickwright.plans import measures
from tickwright.plans.series import Series


def with_signals(
    stats: DataFrame,
    anomaly_z: float = signals.ANOMALY_Z_THRESHOLD,
    momentum_threshold: float = signals.MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Add coefficient of variation, z-score, anomaly flag, momentum and trend to finalized statistics."""
    z = signals.z_score("current_price", "avg_price", "volatility")
    momentum = signals.momentum("current_price", "avg_price")
    return stats.withColumns(
        {
            "coeff_variation": signals.coeff_variation("volatility", "avg_price"),
            "z_score": z,
            "is_anomaly": signals.is_anomaly(z, anomaly_z),
            "momentum": momentum,
            "trend": signals.momentum_trend(momentum, momentum_threshold),
        }
    )


def live_stats(
    ticks: DataFrame,
    keys: Sequence[str] = ("stock",),
    order: SortColumns = TICK_ORDER,
    anomaly_z: float = signals.ANOMALY_Z_THRESHOLD,
    momentum_threshold: float = signals.MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Compute a snapshot of current statistics, anomaly flags and trends from batch or streaming ticks.

    The current price is the last by `order`, and is included in the mean and standard deviation.
    """
    return with_signals(
        summaries.running_stats(ticks, keys, order), anomaly_z, momentum_threshold
    )


def kpis(snapshot: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the ticks, stocks and anomalous stocks in a snapshot. Always returns one row if `keys` is empty."""
    return snapshot.groupBy(*keys).agg(
        F.zeroifnull(F.sum("total_ticks")).alias("total_messages"),
        F.count("*").alias("active_stocks"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    )


def kpi_history(ticks: DataFrame) -> DataFrame:
    """Compute KPIs and trend counts as of the end of each hour with ticks.

    A stock's state carries forward through hours without ticks. Each stock emits deltas to its KPI
    contributions only for its active hours, and a running sum gives the totals. This avoids building
    a row for every stock and hour.
    """
    hourly = summaries.cumulative_summaries(
        ticks.withColumn("hour_bucket", period("ts", HOUR)), "hour_bucket"
    )
    contributions = {
        "total_messages": F.col("total_ticks"),
        "active_stocks": F.col("total_ticks") > 0,
        "anomaly_count": F.col("is_anomaly"),
        "uptrend_count": F.col("trend") == signals.UPTREND,
        "downtrend_count": F.col("trend") == signals.DOWNTREND,
    }
    stock_window = Window.partitionBy("stock").orderBy("hour_bucket")

    def compute_delta(contribution: Column) -> Column:
        value = contribution.cast("long")
        return value - F.lag(value, default=0).over(stock_window)

    deltas = (
        with_signals(summaries.finalize_stats(hourly))
        .withColumns(
            {
                name: compute_delta(contribution)
                for name, contribution in contributions.items()
            }
        )
        .groupBy("hour_bucket")
        .agg(*(F.sum(name).alias(f"{name}_change") for name in contributions))
    )
    delta_series = Series.of_all(deltas, order=("hour_bucket",))
    totals = delta_series.scan(
        running={name: measures.total(f"{name}_change") for name in contributions}
    )
    return totals.rows.select("hour_bucket", *contributions)
