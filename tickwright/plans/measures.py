"""Aggregates that can be computed as partial results and merged, for `Series.scan`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions import moments
from tickwright.functions.numeric import ColumnOrName


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate, defined by the three operations that a sliced series needs.

    Attributes:
        of_rows: aggregates rows over a window frame, or over a group if the frame is None.
        of_parts: combines partial results, given their column, their ordered window and the offset of
            the last one to include.
        merge: merges an earlier and a later result, given their column names.
    """

    of_rows: Callable[[WindowSpec | None], Column]
    of_parts: Callable[[str, WindowSpec, int], Column]
    merge: Callable[[str, str], Column]


def count(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching `condition`."""
    return _simple_measure(
        F.count("*") if condition is None else F.count_if(condition),
        F.sum,
        _null_safe_add,
    )


def total(value: ColumnOrName) -> Measure:
    """Return a measure that sums a column. The sum is null for empty input."""
    return _simple_measure(F.sum(value), F.sum, _null_safe_add)


def minimum(value: ColumnOrName) -> Measure:
    """Return a measure for the minimum non-null value."""
    return _simple_measure(F.min(value), F.min, F.least)


def maximum(value: ColumnOrName) -> Measure:
    """Return a measure for the maximum non-null value."""
    return _simple_measure(F.max(value), F.max, F.greatest)


def price_moments(
    price: ColumnOrName = "price", position: ColumnOrName | None = None
) -> Measure:
    """Return a measure for the moments of non-null prices, or regression moments given a consecutive `position`."""
    with_regression = position is not None
    return Measure(
        of_rows=lambda frame: moments.of(price, position, frame),
        of_parts=lambda partial_col, window, end_offset: moments.cumulative_moments(
            partial_col, window, end_offset, with_regression
        ),
        merge=lambda earlier, later: moments.merge_moments(
            earlier, later, with_regression
        ),
    )


def _simple_measure(
    aggregate: Column,
    combine: Callable[[str], Column],
    merge: Callable[[str, str], Column],
) -> Measure:
    def combine_partials(
        partial_col: str, window: WindowSpec, end_offset: int
    ) -> Column:
        return combine(partial_col).over(
            window.rowsBetween(Window.unboundedPreceding, end_offset)
        )

    return Measure(
        lambda frame: moments.over(aggregate, frame), combine_partials, merge
    )


def _null_safe_add(earlier: str, later: str) -> Column:
    return F.expr(f"coalesce({earlier} + {later}, {earlier}, {later})")
