"""Histogram-based quantiles per group, which use every row and don't depend on partitioning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def binned_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bin_width: float = 0.001,
) -> DataFrame:
    """Return one row per group with `n_values` and each named quantile of its non-null values.

    Each quantile is the upper edge of its bin, so it is at most `bin_width` above the exact value. The window
    runs over bins, whose number depends on the range of the values rather than on the group's size.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.floor(F.col(value_col) / bin_width).alias("bin"))
        .count()
    )
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumn(
        "reached",
        F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window),
    )
    quantile_cols = [
        (
            (F.min(F.when(F.col("reached") >= probability, F.col("bin"))) + 1)
            * bin_width
        ).alias(name)
        for name, probability in quantiles.items()
    ]
    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("n_values"), *quantile_cols
    )
