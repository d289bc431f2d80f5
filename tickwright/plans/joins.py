"""Skew-resistant equi-joins that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.times import HOUR, period
from tickwright.plans import sizing
from tickwright.plans.scratch import ScratchTable, materialize, store

# In a fan-out join, a task joins a key's rows to about this many of its targets.
TARGETS_PER_TILE = 64

# Lower bound on the uncompressed size of a row.
MIN_ROW_BYTES = 8

_SALT = "_salt"
_NUM_SALTS = "_salts"
_NUM_TILES = "_tiles"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | ScratchTable,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has few rows per key.

    The lookup is materialized to measure its size. A small one is broadcast to avoid shuffling `rows`; a
    large one is passed to `salted_join` along with `counts`. `how` is inner, left, left_semi or left_anti.
    """
    lookup_table = lookup if isinstance(lookup, ScratchTable) else store(lookup)
    if _fits_broadcast(lookup_table):
        return rows.join(F.broadcast(lookup_table.rows), list(on), how)
    return salted_join(rows, lookup_table.rows, on, how, counts)


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the join keys in `lookup` if those can be broadcast; otherwise return all rows.

    This never shuffles `rows`. It reduces the work ahead of a join that would drop the other keys anyway.
    """
    keys = store(lookup.select(*on).distinct())
    return (
        rows.join(F.broadcast(keys.rows), list(on), "left_semi")
        if _fits_broadcast(keys)
        else rows
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join that salts each hot key in proportion to its row count.

    Only the lookup rows of hot keys are replicated. Rows with a null in their join key match nothing, so they are
    spread across all tasks. The salt is a row hash, so `rows` needs a column, such as `seq`, that distinguishes duplicates.

    Pass `counts`, with a precomputed row `count` per key, to save a shuffle. It may omit rare keys.
    """
    counts = rows.groupBy(*on).count() if counts is None else counts
    rows_per_slice = sizing.max_rows_per_slice(rows.sparkSession, rows.count())
    # Each hot key fills more than one slice, so there are fewer than `sizing.max_slices` of them.
    hot_keys = F.broadcast(
        materialize(
            _salt_counts_per_key(counts, on, rows_per_slice, _NUM_SALTS).filter(
                f"{_NUM_SALTS} > 1"
            )
        )
    )
    rows, lookup = (
        side.join(hot_keys, list(on), "left").fillna(1, _NUM_SALTS)
        for side in (rows, lookup)
    )
    has_null_key = F.array_contains(F.array(*map(F.isnull, on)), True)
    rows = rows.withColumn(
        _NUM_SALTS,
        F.when(has_null_key, sizing.max_slices(rows.sparkSession)).otherwise(
            F.col(_NUM_SALTS)
        ),
    )
    return (
        _with_salt(rows, _NUM_SALTS)
        .join(_copied(lookup, _NUM_SALTS), [*on, _SALT], how)
        .drop(_SALT)
    )


def fan_out_join(
    rows: DataFrame,
    targets: DataFrame,
    on: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join whose output is much larger than its input.

    A key's distinct targets are hashed into tiles and its rows replicated to each, so a key with twice the
    targets gets twice the tasks. The partition count is fixed, because Spark sizes tasks by their input and
    would run such a join in very few. `num_partitions` defaults to the session's shuffle partition count.
    """
    tile_counts, how = (
        store(
            _salt_counts_per_key(
                targets.groupBy(*on).count(), on, TARGETS_PER_TILE, _NUM_TILES
            )
        ),
        "inner",
    )
    if not _fits_broadcast(tile_counts):
        # Looking up every key would shuffle both sides again, and nearly all keys have a single tile.
        tile_counts, how = store(tile_counts.rows.filter(f"{_NUM_TILES} > 1")), "left"
    rows, targets = (
        lookup_join(side, tile_counts, on, how).fillna(1, _NUM_TILES)
        for side in (rows, targets)
    )
    join_keys = [*on, _SALT]
    num_partitions = num_partitions or sizing.shuffle_partitions(rows.sparkSession)
    replicated_rows = _copied(rows, _NUM_TILES).repartition(num_partitions, *join_keys)
    salted_targets = _with_salt(targets, _NUM_TILES).repartition(
        num_partitions, *join_keys
    )
    return replicated_rows.join(salted_targets.hint("merge"), join_keys).drop(_SALT)


def interval_join(
    events: DataFrame,
    time_col: str,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    times: DataFrame | None = None,
) -> DataFrame:
    """Join each event to every interval where `start_col <= time_col < end_col`. A null bound means unbounded.

    Intervals are exploded into the hourly buckets they overlap, which turns the range condition into an equi-join.
    Only hours within the events' time range are generated; pass `times` to read that range from a cheaper table.
    """
    hour = period(time_col, HOUR)
    min_hour, max_hour = (
        (events if times is None else times).agg(F.min(hour), F.max(hour)).first()
    )
    start_hour = F.greatest(period(start_col, HOUR), F.lit(min_hour or 0))
    end_hour = F.least(period(end_col, HOUR), F.lit(max_hour or 0))
    intervals_by_hour = intervals.withColumn(
        "_hour",
        F.explode(F.when(start_hour <= end_hour, F.sequence(start_hour, end_hour))),
    )
    joined = lookup_join(
        events.withColumn("_hour", hour), intervals_by_hour, ["_hour"]
    ).drop("_hour")
    return joined.filter(
        f"({start_col} IS NULL OR {start_col} <= {time_col}) AND ({end_col} IS NULL OR {time_col} < {end_col})"
    )


def _fits_broadcast(table: ScratchTable) -> bool:
    """Check the broadcast limit by file size and row count, as Parquet can compress millions of rows to a few bytes."""
    max_bytes = sizing.max_broadcast_bytes(table.rows.sparkSession)
    return (
        table.folder.size() <= max_bytes
        and table.rows.count() * MIN_ROW_BYTES <= max_bytes
    )


def _salt_counts_per_key(
    counts: DataFrame, on: Sequence[str], rows_per_salt: int, num_salts_col: str
) -> DataFrame:
    return counts.select(
        *on, F.ceil(F.col("count") / rows_per_salt).alias(num_salts_col)
    )


def _with_salt(rows: DataFrame, num_salts_col: str) -> DataFrame:
    """Assign each row one of its key's salt values, using a hash so that task retries are deterministic."""
    return rows.withColumn(
        _SALT, F.expr(f"pmod(xxhash64({', '.join(rows.columns)}), {num_salts_col})")
    ).drop(num_salts_col)


def _copied(rows: DataFrame, num_salts_col: str) -> DataFrame:
    """Replicate each row once for each of its key's salt values."""
    return rows.withColumn(
        _SALT, F.expr(f"explode(sequence(0L, {num_salts_col} - 1))")
    ).drop(num_salts_col)
