"""Descriptive statistics for each stock's price distribution."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions import moments, signals
from tickwright.functions.numeric import round_half_up, safe_round
from tickwright.operators.summaries import finalize_stats, summarize
from tickwright.plans.ranking import exact_quantiles

# Percentiles included in reports, keyed by column name.
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

DESCRIPTIVE_COLUMNS = (
    "mean",
    "std",
    "min",
    "max",
    "count",
    "skewness",
    "kurtosis",
    *PERCENTILES,
    "cv",
    "price_range",
)


def distribution_aggregates() -> list[Column]:
    """Return the skewness, kurtosis and percentile aggregates that extend the base summary.

    Skewness and excess kurtosis are population statistics, and are 0 for constant prices. Percentiles are
    observed prices with a relative rank error of at most 1/10,000.
    """
    percentiles = F.percentile_approx("price", list(PERCENTILES.values()))
    return [
        safe_round(moments.zero_if_constant(F.skewness("price"))).alias("skewness"),
        safe_round(moments.zero_if_constant(F.kurtosis("price"))).alias("kurtosis"),
        *(
            round_half_up(F.get(percentiles, index)).alias(name)
            for index, name in enumerate(PERCENTILES)
        ),
    ]


def with_descriptive_stats(stats: DataFrame) -> DataFrame:
    """Add report column aliases, the coefficient of variation and the price range to finalized statistics."""
    aliases = {
        "mean": "avg_price",
        "std": "volatility",
        "min": "min_price",
        "max": "max_price",
        "count": "total_ticks",
    }
    return stats.withColumns(
        {
            **{name: F.col(source) for name, source in aliases.items()},
            "cv": signals.coeff_variation("volatility", "avg_price"),
            "price_range": signals.price_range("min_price", "max_price"),
        }
    )


def describe(ticks: DataFrame) -> DataFrame:
    """Compute moments, min/max, approximate percentiles and dispersion per stock in a single aggregation."""
    stats = finalize_stats(summarize(ticks, extra=distribution_aggregates()))
    return with_descriptive_stats(stats).select("stock", *DESCRIPTIVE_COLUMNS)


def quantiles(
    ticks: DataFrame,
    probabilities: Mapping[str, float] = PERCENTILES,
    exact: bool = False,
) -> DataFrame:
    """Return each stock's `tick_count` and one price quantile column per probability, without interpolation."""
    if exact:
        return exact_quantiles(
            ticks, ["stock"], "price", probabilities
        ).withColumnRenamed("size", "tick_count")
    percentiles = F.percentile_approx("price", list(probabilities.values()))
    quantile_cols = (
        F.get(percentiles, index).alias(name)
        for index, name in enumerate(probabilities)
    )
    return ticks.groupBy("stock").agg(F.count("*").alias("tick_count"), *quantile_cols)
