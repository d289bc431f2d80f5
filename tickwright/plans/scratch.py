"""Intermediate tables stored in the cluster's shared folder, so that they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickwright.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)


def shared_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only a local session can fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return Path(_local_folder().name).as_uri()


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback folder for a local session without changing its configuration. It is deleted on exit."""
    folder = tempfile.TemporaryDirectory(
        prefix="tickwright-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder. It is deleted when its `scratch_scope` ends, or otherwise on exit."""
    return _create_folder(spark, purpose).path


def _create_folder(spark: SparkSession, purpose: str) -> Folder:
    folder = (
        Folder(spark, shared_checkpoint_folder(spark))
        / f"tickwright-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it ends, so that repeated runs do not leak storage.

    DataFrames built inside the block must not be used after it.
    """
    scoped_folders: list[Folder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.discard()


@dataclass(frozen=True)
class ScratchTable:
    """A scratch table and its storage location. Discard the folder to free its space early."""

    rows: DataFrame
    folder: Folder


def store(rows: DataFrame) -> ScratchTable:
    """Write rows to a scratch table."""
    spark = rows.sparkSession
    folder = _create_folder(spark, "table") / "rows"
    rows.write.parquet(folder.path)
    return ScratchTable(spark.read.schema(rows.schema).parquet(folder.path), folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Unlike an RDD checkpoint, a table supports column pruning and gives the planner accurate size statistics.
    """
    return store(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
