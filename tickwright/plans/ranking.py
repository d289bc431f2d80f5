"""Ranks and order statistics that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.numeric import ColumnOrName
from tickwright.plans import measures
from tickwright.plans.joins import lookup_join
from tickwright.plans.scratch import materialize
from tickwright.plans.series import Series


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    Spark applies the limit before the shuffle (for `k` up to its `windowGroupLimitThreshold`), so a
    group receives at most `k` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(f"{rank} <= {k}")


def descending_rank(
    rows: DataFrame, keys: Sequence[str], value_col: str, rank: str
) -> DataFrame:
    """Add each row's descending rank within its group. As with SQL `RANK`, ties share a rank and leave gaps."""
    ranks = _histogram(rows, keys, value_col).selectExpr(
        *keys, value_col, f"size - at_or_below + 1 AS {rank}"
    )
    return lookup_join(rows, ranks, [*keys, value_col])


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's `size` and, for each named probability, the value at position `ceil(p * size)`."""
    quantile_exprs = []
    for name, probability in probabilities.items():
        fraction = Fraction(str(probability))
        reaches_quantile = (
            f"at_or_below * {fraction.denominator} >= size * {fraction.numerator}"
        )
        quantile_exprs.append(
            F.expr(f"min({value_col}) FILTER (WHERE {reaches_quantile}) AS {name}")
        )
    return (
        _histogram(rows, keys, value_col)
        .groupBy(*keys)
        .agg(F.max("size").alias("size"), *quantile_exprs)
    )


def dense_index_values(rows: DataFrame, value_col: str, index_col: str) -> DataFrame:
    """Return the distinct values of a column with a zero-based index in ascending order."""
    return (
        Series.of_all(rows.select(value_col).distinct(), (value_col,))
        .scan(before={index_col: measures.count()})
        .rows
    )


def _histogram(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with the cumulative count `at_or_below` and the group's `size`."""
    counts = materialize(
        rows.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    )
    row_count = measures.total("copies")
    series = Series.of(counts, keys, order=(value_col,))
    return series.scan(
        running={"at_or_below": row_count}, overall={"size": row_count}
    ).rows
