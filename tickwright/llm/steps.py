"""Helpers that materialize intermediate results to limit disk usage in jobs that shuffle several times their input size."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickwright.plans.scratch import ScratchTable, store

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def settle(rows: DataFrame) -> ScratchTable:
    """Materialize `rows` as a scratch table in the shared directory and clean up the upstream shuffle files."""
    with _override_conf(rows.sparkSession, _CLEANUP_SETTING, "true"):
        return store(rows)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to 2 MB, since small batches are cheaper to transfer to Python workers."""
    return _override_conf(spark, _BATCH_SETTING, "2000000")


def drop_scratch_tables(*tables: ScratchTable) -> None:
    """Delete scratch tables that are no longer needed."""
    for table in tables:
        table.folder.discard()


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
