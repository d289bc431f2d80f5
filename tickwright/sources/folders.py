"""Folder operations on the file system Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

Writer = Callable[[str], None]

# Spark, Hive and Arrow all skip names that start with an underscore.
RETIRED_PREFIX = "_retired-"


class Folder:
    """A path accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._made_here = self._made_here
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme that non-Spark readers require."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Create an empty file at the path."""
        self._fs.create(self._path, False).close()

    def move_to(self, path: str) -> None:
        """Rename the folder to `path`, which must not already exist."""
        target = Folder(self.spark, path)._path
        if not (
            self._fs.mkdirs(target.getParent()) and self._fs.rename(self._path, target)
        ):
            raise OSError(f"Cannot rename {self.path} to {path}")

    def create_temporary(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion on application exit."""
        if self.exists() or not self._fs.mkdirs(self._path):
            raise OSError(f"Cannot make a new folder at {self.path}")
        self._made_here = True
        self._fs.deleteOnExit(self._path)

    def publish(self, writer: Writer) -> bool:
        """Write the folder atomically. Return False if it already exists.

        `writer` writes to a hidden staging folder, which is then renamed. Assumes no concurrent writers.
        """
        if self.exists():
            return False
        staging = self._sibling("_staging-")
        staging._made_here = True
        try:
            writer(staging.path)
            staging.move_to(self.path)
        finally:
            staging.discard()
        self._made_here = True
        return True

    def discard(self) -> None:
        """Delete the folder only if it was created by this instance or the one it was derived from."""
        if self._made_here:
            self._fs.cancelDeleteOnExit(self._path)
            self._fs.delete(self._path, True)
            self._made_here = False

    def retire(self) -> None:
        """Hide the folder from readers with an atomic rename, then `discard` it.

        Data from earlier runs is only soft-deleted: it remains under a name starting with `RETIRED_PREFIX`.
        """
        retired = self._sibling(RETIRED_PREFIX)
        self.move_to(retired.path)
        retired._made_here, self._made_here = self._made_here, False
        retired.discard()

    def _sibling(self, prefix: str) -> Folder:
        return Folder(
            self.spark,
            f"{self._path.getParent().toString()}/{prefix}{uuid.uuid4().hex}",
        )
