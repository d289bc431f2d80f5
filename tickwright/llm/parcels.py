"""Shuffle many small records as packed binary blobs (parcels), since Spark rows would be several times larger."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwright.llm.texts import run_starts, splitmix64
from tickwright.plans import sizing

PACKED_SCHEMA = "shard int, parcel binary"

# Approximate number of records a task holds in memory at once, on either side of the shuffle.
RECORDS_PER_BATCH = 2**20

_STORED_BYTES_PER_MAP_TASK = 2**26


def shard_count(spark: SparkSession, records: float) -> int:
    """Return the number of shards needed for `records`, rounded up to a multiple of the shuffle partition count."""
    partitions = sizing.shuffle_partitions(spark)
    return partitions * max(1, math.ceil(records / RECORDS_PER_BATCH / partitions))


def capped_shard_count(spark: SparkSession, records: float, per_shard: int) -> int:
    """Return `shard_count`, capped to target at least `per_shard` records each. The cap allows one shard per core.

    Resharding creates a parcel for every pair of shards, no matter how few records each parcel holds.
    """
    return min(
        shard_count(spark, records),
        _round_up_to_core_multiple(spark, records / per_shard),
    )


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce small partitions, since each map task creates its own parcel for every shard."""
    size_bytes = sizing.source_bytes(df)
    return (
        df
        if size_bytes is None
        else df.coalesce(
            _round_up_to_core_multiple(
                df.sparkSession, size_bytes / _STORED_BYTES_PER_MAP_TASK
            )
        )
    )


def rebatch_arrays(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least `RECORDS_PER_BATCH` records for packing. The last may be smaller."""
    buffer, buffered_size = [], 0
    for part in parts:
        buffer.append(part)
        buffered_size += len(part)
        if buffered_size >= RECORDS_PER_BATCH:
            yield joined(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield joined(buffer)


def joined(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays into a read-only array. Copies raw bytes, since NumPy would copy field by field."""
    return unpack(map(np.ascontiguousarray, parts), parts[0].dtype)


def pack(records: np.ndarray, keys: np.ndarray, shards: int) -> pa.RecordBatch:
    """Hash-partition records by their unsigned keys into one parcel per non-empty shard, preserving input order."""
    shard_ids = ((splitmix64(keys) >> 32) * np.uint64(shards) >> 32).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids.take(order)
    starts = run_starts(shard_ids)
    parcels = [part.tobytes() for part in np.split(records.take(order), starts)[1:]]
    return pa.record_batch(
        {
            "shard": pa.array(shard_ids[starts], pa.int32()),
            "parcel": pa.array(parcels, pa.binary()),
        }
    )


def deliver(parcels: DataFrame, shards: float = math.inf) -> DataFrame:
    """Repartition parcels by shard. Shards are assigned round-robin, which balances better than hash partitioning.

    If given, `shards` caps the partition count to avoid empty tasks.
    """
    return parcels.repartitionById(
        min(sizing.shuffle_partitions(parcels.sparkSession), shards), "shard"
    )


def unpack(parcels: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Deserialize parcels into a single record array."""
    return np.frombuffer(b"".join(parcels), dtype)


def _round_up_to_core_multiple(spark: SparkSession, tasks: float) -> int:
    """Round `tasks` up to a positive multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(tasks / cores))
