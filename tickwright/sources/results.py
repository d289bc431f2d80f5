"""Readers and writers for the JSON results that dashboards load: the live snapshot and the batch report.

Results are written as JSON Lines by the executors and published atomically as versions. A missing,
blank or corrupt result is read as empty, so dashboards show "no data" rather than partial results.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.sources.folders import Folder, Writer
from tickwright.sources.stores import Version, VersionedStore
from tickwright.sources.tables import empty_table

SECTIONS = ("descriptive", "predictions", "bollinger", "trends")

REPORT_PARTS = {
    "summary": schemas.REPORT_SUMMARY,
    "stocks": schemas.REPORT_STOCKS,
    "pairs": schemas.REPORT_PAIRS,
}


@dataclass(frozen=True)
class Report:
    """The batch report, held as DataFrames so it scales to any number of stocks.

    Attributes:
        summary: one row with the run time, totals and correlation status; empty if there is no report.
        stocks: one row per stock, with a struct for each of `SECTIONS`.
        pairs: the correlation of each pair of stocks.
    """

    summary: DataFrame
    stocks: DataFrame
    pairs: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> Report:
        """Return an empty placeholder for a missing report."""
        return cls(
            **{
                name: empty_table(spark, schema)
                for name, schema in REPORT_PARTS.items()
            }
        )

    def section(self, name: str) -> DataFrame:
        """Return one of `SECTIONS` as a flattened DataFrame."""
        return self.stocks.select("stock", f"{name}.*")

    def parts(self) -> dict[str, DataFrame]:
        """Return the three DataFrames, keyed by subfolder name."""
        return {name: getattr(self, name) for name in REPORT_PARTS}


def make_json_writer(df: DataFrame) -> Writer:
    """Return a writer that saves `df` as JSON Lines, including null fields, and records the row count."""

    def write(path: str) -> None:
        df.write.json(path, ignoreNullFields=False)
        table_folder = Folder(df.sparkSession, path)
        lines_df = df.sparkSession.read.text(
            [f"{path}/{name}" for name in table_folder.names()]
        )
        row_count_marker(table_folder, lines_df.count()).touch()

    return write


def row_count_marker(table_folder: Folder, row_count: int) -> Folder:
    """Return the path of the empty marker file that readers use to verify a table's row count."""
    return table_folder / f"_rows-{row_count}"


def make_json_parts_writer(parts: Mapping[str, DataFrame]) -> Writer:
    """Return a writer that saves each DataFrame as JSON Lines in a subfolder named after its key."""

    def write(path: str) -> None:
        for name, df in parts.items():
            make_json_writer(df)(f"{path}/{name}")

    return write


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read a JSON result. Return None if the path does not exist or any record is missing or corrupt."""
    if not Folder(spark, path).exists():
        return None
    df = spark.read.schema(f"{schema}, _damaged string").json(
        path, columnNameOfCorruptRecord="_damaged"
    )
    is_corrupt = F.expr(f"_damaged IS NOT NULL OR {df.columns[0]} IS NULL")
    row_count, corrupt_count = df.agg(F.count("*"), F.count_if(is_corrupt)).first()
    is_complete = (
        not corrupt_count and row_count_marker(Folder(spark, path), row_count).exists()
    )
    return df.drop("_damaged") if is_complete else None


def read_latest_json(
    spark: SparkSession, path: str, schema: str, part: str = ""
) -> DataFrame:
    """Read the latest version of a JSON result, or one `part` of it. Return an empty DataFrame if unreadable."""
    latest = VersionedStore(spark, path).latest()
    df = read_json(spark, f"{latest.path}/{part}", schema) if latest else None
    return empty_table(spark, schema) if df is None else df


def write_snapshot(
    snapshot: DataFrame, store: VersionedStore, tag: str | None = None
) -> bool:
    """Publish the live statistics of all stocks. Return False if this tag is already published."""
    return store.publish(make_json_writer(snapshot), tag)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot."""
    return read_latest_json(spark, path, schemas.SNAPSHOT)


def write_report(report: Report, store: VersionedStore, tag: str | None = None) -> None:
    """Publish a report. The previous version stays current until all parts are written."""
    store.publish(make_json_parts_writer(report.parts()), tag)


def read_report(spark: SparkSession, path: str) -> Report:
    """Read the latest report. Return `Report.empty` if any part is missing or corrupt."""
    return read_report_version(spark, VersionedStore(spark, path).latest())


def read_report_version(spark: SparkSession, version: Version | None) -> Report:
    """Read the given report version. Return `Report.empty` if any part is missing or corrupt."""
    parts = version and [
        read_json(spark, f"{version.path}/{name}", schema)
        for name, schema in REPORT_PARTS.items()
    ]
    return Report(*parts) if parts and None not in parts else Report.empty(spark)


class ReportReader:
    """Reads and caches the latest report under a path, validating each version only once."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = VersionedStore(spark, path)
        self._report = Report.empty(spark)
        self.version: Version | None = None

    def read(self) -> Report:
        """Return the latest report and update `version` to match."""
        if (latest := self._versions.latest()) != self.version:
            self._report, self.version = (
                read_report_version(self._versions.folder.spark, latest),
                latest,
            )
        return self._report
