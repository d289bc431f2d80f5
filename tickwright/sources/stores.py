"""Output tables with atomic, idempotent writes, so jobs can be rerun safely.

Each write is a new, immutable subfolder committed by a single rename (see `Folder.publish`). Readers never
see partial writes, and a write retried with the same tag is skipped. Nothing is overwritten in place:
superseded folders are deleted only by the run that wrote them. Each table assumes a single writer.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwright.plans.joins import lookup_join
from tickwright.plans.scratch import materialize
from tickwright.sources.folders import Folder, Writer
from tickwright.sources.tables import as_struct, empty_table

# Number of writes a partition accumulates before the next write compacts it.
COMPACTION_THRESHOLD = 32

# Version folders written by this run and not yet deleted, keyed by path.
_written_folders: dict[str, Folder] = {}


def generate_write_tag() -> str:
    """Generate a unique tag for a write that is not a retry."""
    return f"run-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Version:
    """A committed write."""

    number: int
    tag: str
    path: str


class VersionedStore:
    """A result that is replaced in full, stored as `version=<number>_<tag>` subfolders.

    If `keep` is set, versions written by this run are deleted once that many newer ones exist, which
    gives in-progress reads of older versions time to finish.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.folder = Folder(spark, path)
        self._keep = keep

    def all(self) -> list[Version]:
        """List committed versions, oldest first."""
        versions = []
        for name in self.folder.names():
            number, _, tag = name.removeprefix("version=").partition("_")
            if number.isdigit():
                versions.append(Version(int(number), tag, f"{self.folder.path}/{name}"))
        return versions

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return max(self.all(), key=lambda version: version.number, default=None)

    def publish(
        self, writer: Writer, tag: str | None = None, number: int | None = None
    ) -> bool:
        """Commit a version, by default as the latest. Return False without calling `writer` if the tag exists."""
        versions = self.all()
        if any(version.tag == tag for version in versions):
            return False
        if number is None:
            number = versions[-1].number + 1 if versions else 0
        target = self.folder / f"version={number:012d}_{tag or generate_write_tag()}"
        target.publish(writer)
        _written_folders[target.path] = target
        if self._keep is not None:
            for old_version in versions:
                if (
                    old_version.number <= number - self._keep
                    and old_version.path in _written_folders
                ):
                    self.retire(old_version)
        return True

    def retire(
        self, version: Version, subfolders: Collection[str] | None = None
    ) -> None:
        """Hide a version, or some of its subfolders, from all readers. See `Folder.retire`."""
        folder = _written_folders.get(version.path) or Folder(
            self.folder.spark, version.path
        )
        if subfolders is None or set(folder.names()) <= set(subfolders):
            folder.retire()
            _written_folders.pop(version.path, None)
        else:
            for subfolder in subfolders:
                (folder / subfolder).retire()


class _ParquetTable:
    """Base class for fixed-schema Parquet tables stored as subfolders of one path."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = as_struct(schema)
        self.columns = self.schema.fieldNames()

    def _read(self, paths: Sequence[str], *partition_cols: str) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.columns, *partition_cols)

    def _writer(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Writer:
        return df.selectExpr(*self.columns).write.partitionBy(*partition_by).parquet


class OverwriteTable(_ParquetTable):
    """A table in which each write replaces all rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, keep: int = 3
    ):
        super().__init__(spark, path, schema)
        self._versions = VersionedStore(spark, path, keep)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with `df`."""
        self._versions.publish(self._writer(df), tag)

    def read(self) -> DataFrame:
        """Read the latest version."""
        latest = self._versions.latest()
        return self._read([latest.path] if latest else [])


class AppendTable(_ParquetTable):
    """An append-only table. Any Parquet reader can read its folder as one table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._partition_by = partition_by

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag exists."""
        return Folder(self.spark, f"{self.path}/commit={tag}").exists()

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not Folder(self.spark, self.path).exists()

    def append(self, df: DataFrame, tag: str | None = None) -> bool:
        """Append rows. Return False without writing if this tag is already committed."""
        target = Folder(self.spark, f"{self.path}/commit={tag or generate_write_tag()}")
        return target.publish(self._writer(df, self._partition_by))

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read([] if self.is_new() else [self.path])


class DatePartitionedTable(_ParquetTable):
    """A table partitioned by `trade_date`, with dynamic partition overwrite semantics.

    Replaced partitions are retired, so any Parquet reader sees only one version of each date.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self._versions = VersionedStore(spark, path)

    def replace_dates(self, df: DataFrame) -> None:
        """Replace all date partitions present in `df` in a single commit."""
        self._versions.publish(self._writer(df, ["trade_date"]))
        self._keep_only(set(self.partitions().values()))

    def drop_dates(self, dates: Collection[date]) -> None:
        """Drop the given date partitions. The operation is atomic per partition."""
        self._keep_only(
            {
                path
                for trade_date, path in self.partitions().items()
                if trade_date not in dates
            }
        )

    def partitions(self) -> dict[date, str]:
        """Return the current partition path for each date."""
        return {
            date.fromisoformat(
                name.removeprefix("trade_date=")
            ): f"{version.path}/{name}"
            for version in self._versions.all()
            for name in Folder(self.spark, version.path).names()
        }

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the latest version of each partition, optionally limited to `dates`."""
        return self._read(
            [
                path
                for trade_date, path in self.partitions().items()
                if dates is None or trade_date in dates
            ]
        )

    def _keep_only(self, paths: set[str]) -> None:
        for version in self._versions.all():
            names = Folder(self.spark, version.path).names()
            self._versions.retire(
                version,
                [name for name in names if f"{version.path}/{name}" not in paths],
            )


class MergingTable(_ParquetTable):
    """A partitioned merge-on-read table for frequent small writes whose cost is independent of table size.

    A write only adds files to the affected partitions, and `fold` merges rows from multiple writes at read time.
    Its input includes a `version` column that sorts in write order. Once a partition has accumulated
    `merge_after` writes, the next write compacts it. Other partitions are neither read nor rewritten.
    """

    _WHOLE = ".whole"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_expr: Column,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
        merge_after: int = COMPACTION_THRESHOLD,
    ):
        """`partition_expr` maps each row to an integer, which must be the same for all rows that `fold` merges."""
        super().__init__(spark, path, schema)
        self._partition = partition_expr
        self._fold = fold
        self._merge_after = merge_after
        self._versions = VersionedStore(spark, path)
        self._listed: dict[Version, list[str]] = {}

    def has(self, tag: str) -> bool:
        """Return whether a retained version has this tag."""
        return any(version.tag == tag for version in self._versions.all())

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not self._versions.all()

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the IDs of the partitions that the rows of `df` belong to."""
        return set(df.agg(F.collect_set(self._partition)).first()[0])

    def add(self, df: DataFrame, tag: str) -> bool:
        """Merge `df`, already reduced as by `fold`, into the table. Return False if a retained version has this tag."""
        if self.has(tag):
            return False
        df = df.selectExpr(*self.columns)
        manifest = self._stored()
        to_compact = {
            partition
            for partition, subfolders in manifest.items()
            if len(subfolders) >= self._merge_after
        }
        if to_compact:
            df = materialize(df)
            to_compact &= self.touched_by(df)
        needs_compaction = self._partition.isin(to_compact)
        if to_compact:
            next_version = self._versions.latest().number + 1
            incoming_df = df.filter(needs_compaction).withColumn(
                "version", F.lit(f"{next_version:012d}")
            )
            compacted_df = self._fold(
                incoming_df.unionByName(
                    self._read(self._paths(manifest, to_compact), "version")
                )
            )
            df = df.filter(~needs_compaction).unionByName(
                compacted_df.selectExpr(*self.columns)
            )
        part_col = F.concat(
            F.lit("p"),
            self._partition,
            F.when(needs_compaction, self._WHOLE).otherwise(""),
        )
        partitioned_df = df.withColumn("part", part_col).hint("rebalance", "part")
        self._versions.publish(partitioned_df.write.partitionBy("part").parquet, tag)
        for partition in to_compact:
            for version, name in manifest[partition]:
                self._versions.retire(version, [name])
        return True

    def read(
        self, partitions: Iterable[int] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read merged rows, optionally limited to `partitions` and filtered by a semi join with `matching`."""
        manifest = self._stored()
        selected_partitions = (
            manifest.keys() if partitions is None else manifest.keys() & partitions
        )
        paths = self._paths(manifest, selected_partitions)
        df = self._read(paths, "version")
        if paths and matching is not None:
            df = lookup_join(df, matching.distinct(), matching.columns, "left_semi")
        return (
            self._fold(df) if len(paths) > len(selected_partitions) else df
        ).selectExpr(*self.columns)

    def _stored(self) -> dict[int, list[tuple[Version, str]]]:
        """Return each partition's active subfolders, oldest first. Directory listings are cached per version."""
        cached_listings = self._listed
        self._listed = {
            version: (
                cached_listings[version]
                if version in cached_listings
                else Folder(self.spark, version.path).names()
            )
            for version in self._versions.all()
        }
        manifest = defaultdict(list)
        for version, names in self._listed.items():
            for name in names:
                subfolders = manifest[
                    int(name.removeprefix("part=p").removesuffix(self._WHOLE))
                ]
                if name.endswith(self._WHOLE):
                    subfolders.clear()
                subfolders.append((version, name))
        return dict(manifest)

    @staticmethod
    def _paths(
        manifest: dict[int, list[tuple[Version, str]]], partitions: Iterable[int]
    ) -> list[str]:
        return [
            f"{version.path}/{name}"
            for partition in partitions
            for version, name in manifest[partition]
        ]


class UpsertTable(MergingTable):
    """A table with one row per key, in which a newer row replaces an older one."""

    HASH_PARTITIONS = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_expr: Column | None = None,
        merge_after: int = COMPACTION_THRESHOLD,
    ):
        """`partition_expr` must be determined by the keys. Defaults to hash partitioning on them."""
        self.keys = list(keys)
        if partition_expr is None:
            partition_expr = F.pmod(F.xxhash64(*keys), F.lit(self.HASH_PARTITIONS))
        super().__init__(spark, path, schema, partition_expr, self._newest, merge_after)

    def rows_for(self, changes_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `changes_df`. Other rows are filtered out before merging."""
        keys_df = changes_df.select(self.keys)
        return self.read(
            [] if self.is_new() else self.touched_by(keys_df), matching=keys_df
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.columns), "version").alias("row")
        select_exprs = (
            name if name in self.keys else f"row.{name}" for name in self.columns
        )
        return df.groupBy(self.keys).agg(latest_row).selectExpr(*select_exprs)
