"""Incremental refresh of the full batch report, with one cumulative report per date in the history."""

import logging
import uuid
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.jobs.report import (
    MIN_REPORT_ROWS,
    get_report_timestamp,
    build_stock_sections,
)
from tickwright.operators import daily
from tickwright.operators.buckets import BUCKET_SECONDS
from tickwright.operators.correlation import correlate_through_dates
from tickwright.operators.ticks import LEADERS, checksum, watch_counts
from tickwright.plans.joins import lookup_join
from tickwright.plans.ranking import top_k
from tickwright.plans.scratch import materialize, scratch_scope
from tickwright.sources.folders import Folder
from tickwright.sources.results import REPORT_PARTS, Report, row_count_marker
from tickwright.sources.stores import Version, VersionedStore
from tickwright.sources.tables import empty_table

logger = logging.getLogger(__name__)

# A daily report's version number is date ordinal * REVISIONS + revision, so the highest version, which
# `read_report` loads, always belongs to the latest date.
REVISIONS = 100_000

# Selects the stocks to correlate from a DataFrame of `run_date` and `stock`.
StockSelector = Callable[[DataFrame], DataFrame]


def most_watched_selector(watchlists: DataFrame, count: int = LEADERS) -> StockSelector:
    """Return a selector for each report's top `count` stocks by watchlist count, breaking ties in code point order."""

    def select_most_watched(stocks: DataFrame) -> DataFrame:
        watched_stocks = lookup_join(stocks, watch_counts(watchlists), ["stock"])
        return top_k(
            watched_stocks, ["run_date"], [F.desc("lists"), "stock"], count
        ).select(stocks.columns)

    return select_most_watched


class DailyReports:
    """Stores one report per UTC date with ticks, covering all ticks up to and including that date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        correlated: StockSelector | None = None,
        bucket_seconds: int = BUCKET_SECONDS,
    ):
        """`correlated` selects the stocks for each report's correlation section. Defaults to all stocks."""
        self.spark = spark
        self._versions = VersionedStore(spark, path)
        self._correlated = correlated or (lambda stocks: stocks)
        self._bucket_seconds = bucket_seconds

    def refresh(
        self,
        ticks: DataFrame,
        as_of: datetime | None = None,
        min_rows: int = MIN_REPORT_ROWS,
    ) -> list[date]:
        """Publish every daily report that is missing or whose ticks have changed, and return the dates that failed.

        Ticks are aggregated once per stock and date. All reports are derived from those summaries and written
        together, so the cost is not quadratic in the history length. Each report is then published independently:
        a failure is logged and leaves that report's previous version and all other reports readable.
        """
        with scratch_scope():
            summaries = materialize(
                daily.daily_summaries(ticks, checksum(), *daily.report_aggregates())
            )
            stocks = materialize(_build_daily_stock_sections(summaries))
            corr_stocks = materialize(
                self._correlated(stocks.select("run_date", "stock"))
            )
            totals = materialize(
                _compute_daily_totals(stocks, corr_stocks, self._bucket_seconds).filter(
                    f"total_rows >= {min_rows}"
                )
            )
            tags = dict(totals.select("run_date", "tag").collect())
            published_tags = {version.tag for version in self._current().values()}
            pending_tags = {
                run_date: tag
                for run_date, tag in sorted(tags.items())
                if tag not in published_tags
            }
            failed_dates = []
            if pending_tags:
                is_pending = F.col("run_date").isin(list(pending_tags))
                reports = self._editions(
                    ticks,
                    *(df.filter(is_pending) for df in (totals, stocks, corr_stocks)),
                    as_of,
                )
                failed_dates = self._publish(reports, pending_tags)
        retained_versions = [
            version for run_date, version in self._current().items() if run_date in tags
        ]
        for version in set(self._stored()).difference(retained_versions):
            self._versions.retire(version)
        return failed_dates

    def read_all(self) -> Report:
        """Read the current version of every daily report, adding a `run_date` column to each part."""
        versions = self._current().values()
        run_date = F.to_date(
            F.regexp_extract("_metadata.file_path", r".*/version=\d+_([\d-]+)\.", 1)
        )

        def read_part(name: str, schema: str) -> DataFrame:
            if not versions:
                return empty_table(self.spark, f"{schema}, run_date date")
            df = self.spark.read.schema(schema).json(
                [f"{version.path}/{name}" for version in versions]
            )
            return df.withColumn("run_date", run_date)

        return Report(
            *(read_part(name, schema) for name, schema in REPORT_PARTS.items())
        )

    def _stored(self) -> list[Version]:
        """List the daily report versions, excluding the low-numbered versions written by `ReportJob`."""
        return [
            version for version in self._versions.all() if version.number >= REVISIONS
        ]

    def _current(self) -> dict[date, Version]:
        return {
            date.fromordinal(version.number // REVISIONS): version
            for version in self._stored()
        }

    def _editions(
        self,
        ticks: DataFrame,
        totals: DataFrame,
        stocks: DataFrame,
        corr_stocks: DataFrame,
        as_of: datetime | None,
    ) -> Report:
        correlation = correlate_through_dates(ticks, corr_stocks, self._bucket_seconds)
        summary = totals.join(correlation.status, "run_date", "left").selectExpr(
            "run_date",
            f"{get_report_timestamp(as_of)}D AS timestamp",
            "total_rows",
            "stock_count",
            "status AS correlation_status",
            "coalesce(rows_used, 0) AS rows_used",
        )
        pairs = materialize(correlation.pairs.drop("rows_used")).orderBy(
            "run_date", "stock_a", "stock_b"
        )
        return Report(
            summary, stocks.drop("checksum").orderBy("run_date", "stock"), pairs
        )

    def _publish(self, reports: Report, tags: dict[date, str]) -> list[date]:
        staging = self._versions.folder / f"_staging-{uuid.uuid4().hex}"
        staging.create_temporary()
        current, failed_dates = self._current(), []
        try:
            for name, df in reports.parts().items():
                df.write.partitionBy("run_date").json(
                    (staging / name).path, ignoreNullFields=False
                )
                row_counts = dict(df.groupBy("run_date").count().collect())
                for run_date in tags:
                    row_count_marker(
                        staging / f"{name}/run_date={run_date}",
                        row_counts.get(run_date, 0),
                    ).touch()
            for run_date, tag in tags.items():
                version_no = (
                    current[run_date].number + 1
                    if run_date in current
                    else run_date.toordinal() * REVISIONS
                )
                try:
                    self._versions.publish(
                        partial(_assemble, staging, run_date), tag, version_no
                    )
                except Exception:
                    logger.exception("The edition of %s failed", run_date)
                    failed_dates.append(run_date)
        finally:
            staging.discard()
        return failed_dates


def _build_daily_stock_sections(summaries: DataFrame) -> DataFrame:
    """Build each stock's sections for every report date since its first tick, with a cumulative tick `checksum`."""
    cumulative_stats = daily.cumulative_report_stats(summaries).withColumns(
        {
            "checksum": F.sum("checksum").over(daily.cumulative_date_window()),
            "next_date": F.lead("trade_date").over(daily.date_window()),
        }
    )
    sections = build_stock_sections(
        cumulative_stats, "trade_date", "next_date", "checksum"
    )
    # This array stays small: it has at most one entry per calendar date.
    sections = sections.withColumn(
        "dates", summaries.agg(F.collect_set("trade_date")).scalar()
    )
    effective_dates = F.expr(
        "filter(dates, day -> day >= trade_date AND (next_date IS NULL OR day < next_date))"
    )
    return sections.withColumn("run_date", F.explode(effective_dates)).drop(
        "trade_date", "next_date", "dates"
    )


def _compute_daily_totals(
    stocks: DataFrame, corr_stocks: DataFrame, bucket_seconds: int
) -> DataFrame:
    """Compute each daily report's totals and a `tag` that fingerprints its ticks, correlated stocks and bucket size."""
    totals = stocks.groupBy("run_date").agg(
        F.sum("descriptive.count").alias("total_rows"),
        F.count("*").alias("stock_count"),
        F.sum("checksum").alias("ticks"),
    )
    stock_hashes = corr_stocks.groupBy("run_date").agg(
        F.bit_xor(F.xxhash64("stock")).alias("members")
    )
    digest = F.hex(F.xxhash64("ticks", "members", F.lit(bucket_seconds)))
    return totals.join(stock_hashes, "run_date", "left").withColumn(
        "tag", F.concat_ws(".", "run_date", digest)
    )


def _assemble(staging: Folder, run_date: date, path: str) -> None:
    """Move the staged parts of one daily report to `path`."""
    for name in REPORT_PARTS:
        (staging / f"{name}/run_date={run_date}").move_to(f"{path}/{name}")
