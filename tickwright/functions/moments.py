"""Mergeable statistical moments of a price sequence.

Moments are stored as a struct: the price count `n`, the sum `total` in millionths, and `m2`, the sum of
squared deviations from the mean. Linear regression (`line`) moments add `cxy`, the co-moment of price and
tick position. The moments of an empty sequence are null.

Partial moments are merged with the pairwise update of Chan, Golub and LeVeque (1979), which avoids
catastrophic cancellation between large sums. This allows one stock to be aggregated across tasks, days or
micro-batches. Functions that read moments take the name of the struct column.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions.numeric import (
    MILLIONTHS,
    ColumnOrName,
    millionths,
    round_half_up,
)

SCHEMA = "struct<n: bigint, total: double, m2: double>"
LINE_SCHEMA = "struct<n: bigint, total: double, m2: double, cxy: double>"

# A standard deviation can be an exact rounding tie in decimal but carry floating-point error from the prices.
_STD_TOLERANCE = 5e-12


def over(aggregate: Column, frame: WindowSpec | None) -> Column:
    """Apply the aggregate over a window frame, or leave it as a group aggregate if `frame` is None."""
    return aggregate if frame is None else aggregate.over(frame)


def zero_if_constant(aggregate: Column, price: ColumnOrName = "price") -> Column:
    """Return the given dispersion or shape aggregate, or exactly 0 if all prices in the group are equal.

    Merging partial aggregates leaves a tiny floating-point variance for constant prices, which makes
    ratios of moments, such as skewness, numerically unstable.
    """
    return F.when(F.min(price) < F.max(price), aggregate).otherwise(0.0)


def of(
    price: ColumnOrName = "price",
    position: ColumnOrName | None = None,
    frame: WindowSpec | None = None,
) -> Column:
    """Aggregate non-null prices into a moments struct, including `cxy` if `position` is given."""
    count = over(F.count(price), frame)
    m2 = over(F.regr_sxx(price, price), frame)
    if frame is None:
        m2 = zero_if_constant(m2, price)
    fields = [
        count.alias("n"),
        over(F.sum(millionths(price)), frame).alias("total"),
        m2.alias("m2"),
    ]
    if position is not None:
        fields.append(over(F.regr_sxy(price, position), frame).alias("cxy"))
    return F.when(count > 0, F.struct(*fields))


def merge_moments(earlier_col: str, later_col: str, line: bool = False) -> Column:
    """Merge the moments of two consecutive price sequences. Either may be null."""
    return F.expr(_merge_moments_sql(earlier_col, later_col, line))


def aggregate_moments(moments_col: str) -> Column:
    """Merge all partial moments in a group. Groups must be small, as each is collected into an array first."""
    merge_sql = _merge_moments_sql("earlier", "later", line=False)
    return F.expr(
        f"aggregate(sort_array(collect_list({moments_col})), cast(NULL AS {SCHEMA}), (earlier, later) -> {merge_sql})"
    )


def cumulative_moments(
    moments_col: str,
    window: WindowSpec,
    end: int = Window.currentRow,
    line: bool = False,
) -> Column:
    """Merge consecutive partial moments over a window, from its first row to row offset `end`."""
    frame = window.rowsBetween(Window.unboundedPreceding, end)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    n = F.col(f"{moments_col}.n")
    total = F.col(f"{moments_col}.total")
    n_preceding = F.sum(n).over(preceding_frame)
    mean_delta = mean(moments_col) - F.sum(total).over(preceding_frame) / (
        n_preceding * MILLIONTHS
    )
    weighted_delta = mean_delta * n_preceding * n

    def cumulative_sum(field: str, correction: Column) -> Column:
        return (
            F.sum(F.col(f"{moments_col}.{field}") + F.zeroifnull(correction))
            .over(frame)
            .alias(field)
        )

    count = F.sum(n).over(frame)
    fields = [
        count.alias("n"),
        F.sum(total).over(frame).alias("total"),
        cumulative_sum("m2", mean_delta * weighted_delta / (n_preceding + n)),
    ]
    if line:
        fields.append(cumulative_sum("cxy", weighted_delta / 2))
    return F.when(count > 0, F.struct(*fields))


def mean(moments_col: str) -> Column:
    """Return the mean price."""
    return F.expr(_mean_sql(moments_col))


def sample_std(moments_col: str) -> Column:
    """Return the sample standard deviation, or 0 for a single price."""
    return F.expr(f"sqrt({moments_col}.m2 / greatest({moments_col}.n - 1, 1))")


def rounded_mean(moments_col: str) -> Column:
    """Return the mean, rounded half up for output."""
    return round_half_up(mean(moments_col))


def rounded_std(moments_col: str) -> Column:
    """Return the sample standard deviation, rounded half up for output."""
    return round_half_up(sample_std(moments_col) + _STD_TOLERANCE)


def _mean_sql(moments_col: str) -> str:
    return f"{moments_col}.total / ({moments_col}.n * {MILLIONTHS}D)"


def _merge_moments_sql(a: str, b: str, line: bool) -> str:
    mean_delta = f"({_mean_sql(b)} - {_mean_sql(a)})"
    fields = [
        f"{a}.n + {b}.n AS n",
        f"{a}.total + {b}.total AS total",
        f"{a}.m2 + {b}.m2 + {mean_delta} * {mean_delta} * {a}.n * {b}.n / ({a}.n + {b}.n) AS m2",
    ]
    if line:
        fields.append(f"{a}.cxy + {b}.cxy + {mean_delta} * {a}.n * {b}.n / 2 AS cxy")
    return f"CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} ELSE struct({', '.join(fields)}) END"
