"""Task and partition sizing derived from the Spark session configuration."""

import re

from pyspark.sql import DataFrame, SparkSession

MIN_SLICE_ROWS_SETTING = "spark.tickwright.minSliceRows"
MAX_BROADCAST_BYTES_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# Sorting this many rows in one task is cheap, so splitting a smaller key costs more than it saves.
DEFAULT_MIN_SLICE_ROWS = 65_536

# Several slices per shuffle partition let hash partitioning balance the load.
SLICES_PER_PARTITION = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(
    spark: SparkSession, total_size: int | None, max_per_task: int
) -> int:
    """Return the shuffle partition count, raised if needed to cap a task's share of `total_size` at `max_per_task`."""
    return max(shuffle_partitions(spark), -(-(total_size or 0) // max_per_task))


def max_slices(spark: SparkSession) -> int:
    """Return the maximum number of full slices per table. It depends on the cluster, not on the data."""
    return SLICES_PER_PARTITION * shuffle_partitions(spark)


def max_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is considered hot and is split."""
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    return max(min_rows, -(-total_rows // max_slices(spark)), 1)


def source_bytes(df: DataFrame) -> int | None:
    """Return the total stored size of a plan's sources without scanning them, or None if unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return total_bytes if total_bytes < 2**62 else None


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes. A negative value disables broadcasting."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(MAX_BROADCAST_BYTES_SETTING).lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
