"""The input tables of a data folder, each stored as `<name>.parquet` (a single file or a folder of files)."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwright import schemas

SCHEMAS = {
    "ticks": schemas.TICKS,
    "tick_messages": schemas.MESSAGES,
    "archive_lines": schemas.ARCHIVE_LINES,
    "listings": schemas.LISTINGS,
    "watchlists": schemas.WATCHLISTS,
    "chart_requests": schemas.CHART_REQUESTS,
    "stream_sessions": schemas.STREAM_SESSIONS,
}

BATCH_BYTES_PER_CORE = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in on-disk bytes, scaled to the cluster's parallelism."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream in size-limited micro-batches. File order is not guaranteed."""
    # The file stream source accepts a single file only if its path is a glob pattern.
    glob_pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir) + f"/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes(spark))
        .parquet(glob_pattern)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(as_struct(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
