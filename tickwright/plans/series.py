"""Window calculations over keys that are too large for one task.

`Window.partitionBy("stock")` sorts all rows of a stock in one task. A `Series` splits hot keys into slices
of consecutive rows, evaluates the window per slice and then combines the results:

* running aggregates merge in the partial aggregates of earlier slices, one small row per slice;
* sliding frames replicate the few overlap rows they need from neighbouring slices.

Slice boundaries are sampled, as in a range partitioner, and include every ordering column, so even a
burst of ticks with the same timestamp is split. They affect only partitioning, never the result. The
input rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions.order import TICK_ORDER, SortColumns
from tickwright.plans import sizing
from tickwright.plans.measures import Measure
from tickwright.plans.projections import with_fields_once
from tickwright.plans.scratch import cached, materialize

SAMPLES_PER_SLICE = 32
MIN_SAMPLES_PER_SLICE = 8

# Estimated stored size of a row, used to choose the initial sampling fraction.
ESTIMATED_ROW_BYTES = 16

_DUMMY_KEY = "_only_key"
_SLICE = "_slice"
_LAST_SLICE = "_last_slice"
_IS_OVERLAP = "_borrowed"

Measures = Mapping[str, Measure]


@dataclass(frozen=True)
class Series:
    """Rows ordered within each key. Create one with `Series.of` and read the result from `rows`."""

    _sliced: DataFrame
    keys: tuple[str, ...]
    order: SortColumns
    is_split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("stock",),
        order: SortColumns = TICK_ORDER,
    ) -> Series:
        """Sample the input to detect hot keys, and assign each row to a slice.

        Keys must not be null, and the order must be unique within a key. The input is read more than
        once, so materialize it first if it is expensive to compute.
        """
        keys = tuple(keys)
        boundaries = _slice_boundaries(df, keys, order)
        if boundaries is None:
            return cls(df, keys, order, is_split=False)
        return cls(
            _assign_slices(df, boundaries, keys, order), keys, order, is_split=True
        )

    @classmethod
    def of_all(cls, df: DataFrame, order: SortColumns) -> Series:
        """Create a global series using a constant key, which is split like any other hot key when large."""
        return cls.of(
            materialize(df.withColumn(_DUMMY_KEY, F.lit(0))), [_DUMMY_KEY], order
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with every column added so far."""
        return self._sliced.drop(_DUMMY_KEY, _SLICE, _LAST_SLICE)

    def scan(
        self,
        running: Measures | None = None,
        before: Measures | None = None,
        overall: Measures | None = None,
    ) -> Series:
        """Add a window aggregate column for each named measure.

        Args:
            running: aggregated over the key's rows up to and including the current row.
            before: aggregated over the key's rows preceding the current row.
            overall: aggregated over all the key's rows.
        """
        frames = (
            (running, Window.currentRow),
            (before, -1),
            (overall, Window.unboundedFollowing),
        )
        agg_specs = [
            (name, measure, end)
            for measures, end in frames
            for name, measure in (measures or {}).items()
        ]
        window = self._window()
        df = self._sliced.withColumns(
            {
                name: measure.of_rows(
                    window.rowsBetween(Window.unboundedPreceding, end)
                )
                for name, measure, end in agg_specs
            }
        )
        if not self.is_split:
            return replace(self, _sliced=df)

        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        partial_aggs = []
        carry_columns = {}
        merged_columns = {}
        for name, measure, end in agg_specs:
            carry_name = f"_carried_{name}"
            is_overall = end == Window.unboundedFollowing
            partial_aggs.append(measure.of_rows(None).alias(name))
            carry_columns[carry_name] = measure.of_parts(
                name, cross_slice_window, end if is_overall else -1
            )
            merged_columns[name] = (
                F.coalesce(carry_name, name)
                if is_overall
                else measure.merge(carry_name, name)
            )
        slice_key = self._slice_key()
        carry_df = (
            self._hot_rows()
            .groupBy(slice_key)
            .agg(*partial_aggs)
            .withColumns(carry_columns)
        )
        joined = df.join(carry_df.select(*slice_key, *carry_columns), slice_key, "left")
        return replace(
            self, _sliced=joined.withColumns(merged_columns).selectExpr(df.columns)
        )

    def sliding(
        self,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> Series:
        """Add columns computed over at most `before` preceding and `after` following rows.

        `transform` takes a DataFrame and its ordered window, and returns the same rows with added columns.
        """
        if not (self.is_split and (before or after)):
            return replace(self, _sliced=transform(self._sliced, self._window()))
        df = self._sliced.withColumn(_IS_OVERLAP, F.lit(False))
        for overlap, direction in ((before, 1), (after, -1)):
            if overlap:
                df = df.unionByName(self._lent_rows(overlap, direction))
        df = transform(df, self._window())
        return replace(self, _sliced=df.filter(f"NOT {_IS_OVERLAP}").drop(_IS_OVERLAP))

    def _slice_key(self) -> list[str]:
        """Return the window's partition columns.

        The last slice index is determined by the key, but including it lets Spark push the `_hot_rows`
        filter below a window.
        """
        return [*self.keys, _LAST_SLICE, _SLICE] if self.is_split else list(self.keys)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key()).orderBy(*self.order)

    def _hot_rows(self) -> DataFrame:
        return self._sliced.filter(f"{_LAST_SLICE} IS NOT NULL")

    def _lent_rows(self, overlap: int, direction: int) -> DataFrame:
        """Replicate the `overlap` rows at one edge of each slice into the slices beyond that edge.

        A slice may hold only one row, so the rows are copied to `overlap` slices, not just the adjacent one.
        """
        edge_order = [
            F.desc(name) if direction > 0 else F.asc(name) for name in self.order
        ]
        rank = F.row_number().over(
            Window.partitionBy(*self.keys, _SLICE).orderBy(*edge_order)
        )
        edge_rows = (
            self._hot_rows()
            .withColumn("_depth", rank)
            .filter(f"_depth <= {overlap}")
            .drop("_depth")
        )
        target_slices = F.expr(
            f"explode(sequence({_SLICE} + {direction}, {_SLICE} + {direction * overlap}))"
        )
        return edge_rows.withColumn(_SLICE, target_slices).withColumn(
            _IS_OVERLAP, F.lit(True)
        )


def _slice_boundaries(
    df: DataFrame, keys: tuple[str, ...], order: SortColumns
) -> pa.Table | None:
    """Return the sorted slice boundaries of each hot key, or None if there are no hot keys.

    There are at most twice `sizing.max_slices` boundaries regardless of table size. They are collected
    once so that every branch of the plan, and every retried task, uses the same boundaries.
    """
    spark = df.sparkSession
    size_bytes = sizing.source_bytes(df)
    positions = df.select(*keys, F.struct(*order).alias("position"))
    # One scan is enough if the row count estimate is close. Otherwise, count the rows and resample.
    for estimate in (
        (None,) if size_bytes is None else (size_bytes // ESTIMATED_ROW_BYTES, None)
    ):
        fraction = min(
            1.0,
            SAMPLES_PER_SLICE
            / sizing.max_rows_per_slice(
                spark, df.count() if estimate is None else estimate
            ),
        )
        with cached(positions.sample(fraction, seed=0)) as sample:
            sample_count, max_key_count = (
                sample.groupBy(*keys)
                .count()
                .agg(F.sum("count"), F.max("count"))
                .first()
            )
            stride = max(
                1,
                round(
                    fraction
                    * sizing.max_rows_per_slice(
                        spark, round((sample_count or 0) / fraction)
                    )
                ),
            )
            if stride >= MIN_SAMPLES_PER_SLICE or fraction == 1 or estimate is None:
                return (
                    _every_nth(sample, keys, stride)
                    if (max_key_count or 0) > stride
                    else None
                )
    return None


def _every_nth(
    sample: DataFrame, keys: tuple[str, ...], stride: int
) -> pa.Table | None:
    boundaries = (
        sample.withColumn(
            "nth", F.row_number().over(Window.partitionBy(*keys).orderBy("position"))
        )
        .filter(f"nth % {stride} = 0")
        .limit(2 * sizing.max_slices(sample.sparkSession))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("position")).alias("_cuts"))
        .withColumn(_LAST_SLICE, F.size("_cuts"))
        .filter(f"{_LAST_SLICE} > 0")
        .toArrow()
    )
    return boundaries if boundaries.num_rows else None


def _assign_slices(
    df: DataFrame, boundaries: pa.Table, keys: tuple[str, ...], order: SortColumns
) -> DataFrame:
    """Set each row's slice index to the number of boundaries at or before it.

    Uses a binary search in generated code. Each step references the previous one three times, so letting
    the optimizer inline them would triple the expression size at every step.
    """
    columns = df.columns
    boundaries_df = df.sparkSession.createDataFrame(boundaries)
    df = df.join(F.broadcast(boundaries_df), list(keys), "left")
    df = df.withColumns({_SLICE: F.lit(0), "_position": F.struct(*order)})
    for bit in reversed(range(pc.max(boundaries[_LAST_SLICE]).as_py().bit_length())):
        candidate = f"{_SLICE} + {1 << bit}"
        step = F.expr(
            f"struct(if(get(_cuts, {candidate} - 1) <= _position, {candidate}, {_SLICE}) AS _found)"
        )
        df = with_fields_once(df, step).drop(_SLICE).withColumnRenamed("_found", _SLICE)
    return df.selectExpr(*columns, _LAST_SLICE, _SLICE)
