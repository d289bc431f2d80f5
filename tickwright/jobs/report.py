"""Batch report job: per-stock descriptive statistics, forecast, bands and trend, plus cross-stock correlation."""

import time
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions import moments
from tickwright.functions.order import TICK_ORDER, SortColumns
from tickwright.jobs.history import load_history
from tickwright.operators.bands import BAND_COLUMNS, with_bands
from tickwright.operators.buckets import BUCKET_SECONDS
from tickwright.operators.correlation import correlate_all, correlate_stocks
from tickwright.operators.descriptive import (
    DESCRIPTIVE_COLUMNS,
    distribution_aggregates,
    with_descriptive_stats,
)
from tickwright.operators.forecast import FORECAST_COLUMNS, with_forecast
from tickwright.operators.summaries import finalize_stats, summarize
from tickwright.operators.ticks import RECENT_TICKS, with_tick_index
from tickwright.operators.trend import TREND_COLUMNS, with_trend
from tickwright.plans.scratch import materialize, scratch_scope
from tickwright.schemas import REJECTED_LINES
from tickwright.sources.history import HISTORY_ORDER
from tickwright.sources.results import SECTIONS, Report, read_report, write_report
from tickwright.sources.stores import OverwriteTable, VersionedStore

MIN_REPORT_ROWS = 5
MAX_RETAINED_REPORTS = 10


def get_report_timestamp(as_of: datetime | None) -> float:
    """Return `as_of`, or the current time if it is None, as epoch seconds rounded to two decimals."""
    return round(as_of.timestamp() if as_of else time.time(), 2)


def analyse(ticks: DataFrame, order: SortColumns = TICK_ORDER) -> DataFrame:
    """Return one row per stock, with a struct column for each per-stock report section.

    The sections match the output of `describe`, `forecast`, `bollinger` and `trend`. The forecast already
    requires a tick index, so all four are computed in a single aggregation over the indexed ticks.
    """
    recent_tick = F.expr(
        f"if(tick_index >= size - {RECENT_TICKS}, struct(tick_index, price), NULL)"
    )
    extra_aggs = [
        *distribution_aggregates(),
        moments.of("price", position="tick_index").alias("line"),
        F.sort_array(F.collect_list(recent_tick)).alias("recent"),
    ]
    return build_stock_sections(
        summarize(
            with_tick_index(ticks, order, size="size"),
            order=("tick_index",),
            extra=extra_aggs,
        )
    )


def build_stock_sections(summaries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build the per-stock sections from summaries that include `line`, `recent` and the distribution aggregates."""
    analysed = with_trend(
        with_forecast(with_bands(with_descriptive_stats(finalize_stats(summaries))))
    )
    sections = zip(
        SECTIONS,
        (DESCRIPTIVE_COLUMNS, FORECAST_COLUMNS, BAND_COLUMNS, TREND_COLUMNS),
        strict=True,
    )
    return analysed.select(
        *passthrough_cols,
        "stock",
        *(F.struct(*columns).alias(name) for name, columns in sections),
    )


def build_batch_report(
    ticks: DataFrame,
    as_of: datetime | None = None,
    min_rows: int = MIN_REPORT_ROWS,
    bucket_seconds: int = BUCKET_SECONDS,
    order: SortColumns = TICK_ORDER,
    correlated: Sequence[str] | None = None,
) -> Report | None:
    """Build the report for all stocks, sorted by stock. Return None if there are fewer than `min_rows` ticks.

    The correlation section covers the stocks listed in `correlated`, or all stocks by default.
    """
    stocks = materialize(analyse(ticks, order))
    tick_count = F.col("descriptive.count")
    totals = stocks.agg(
        F.zeroifnull(F.sum(tick_count)), F.count("*"), F.min_by("stock", tick_count)
    )
    total_rows, stock_count, least_frequent_stock = totals.first()
    if total_rows < min_rows:
        return None
    if correlated is None:
        correlation = correlate_all(
            ticks, bucket_seconds, census=(stock_count, least_frequent_stock)
        )
    else:
        correlation = correlate_stocks(ticks, correlated, bucket_seconds)
    summary = correlation.status.selectExpr(
        f"{get_report_timestamp(as_of)}D AS timestamp",
        f"{total_rows}L AS total_rows",
        f"{stock_count}L AS stock_count",
        "status AS correlation_status",
        "rows_used",
    )
    return Report(
        summary,
        stocks.orderBy("stock"),
        correlation.pairs.drop("rows_used").orderBy("stock_a", "stock_b"),
    )


class ReportJob:
    """Publishes reports to `<folder>/report`. A new report replaces the previous one only once fully written."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_seconds: int = BUCKET_SECONDS,
        min_rows: int = MIN_REPORT_ROWS,
        correlated: Sequence[str] | None = None,
    ):
        """Configure the job. A time bucket rarely contains every stock, so set `correlated` to get pairs."""
        self.spark = spark
        self.path = f"{folder}/report"
        self.quarantine = OverwriteTable(
            spark, f"{folder}/rejected_lines", REJECTED_LINES
        )
        self._versions = VersionedStore(spark, self.path, keep=MAX_RETAINED_REPORTS)
        self._bucket_seconds = bucket_seconds
        self._min_rows = min_rows
        self._correlated = correlated

    def run(self, history_path: str, as_of: datetime | None = None) -> bool:
        """Publish a report from a CSV history. Return False and write no report if it is missing or too short."""
        with scratch_scope():
            return self.run_on(
                load_history(self.spark, history_path, self.quarantine),
                as_of,
                HISTORY_ORDER,
            )

    def run_on(
        self,
        ticks: DataFrame,
        as_of: datetime | None = None,
        order: SortColumns = TICK_ORDER,
        tag: str | None = None,
    ) -> bool:
        """Publish a report from `ticks`. Return False and write nothing if there are too few or the tag exists."""
        if any(version.tag == tag for version in self._versions.all()):
            return False
        with scratch_scope():
            report = build_batch_report(
                ticks,
                as_of,
                self._min_rows,
                self._bucket_seconds,
                order,
                self._correlated,
            )
            if report:
                write_report(report, self._versions, tag)
        return report is not None

    def read(self) -> Report:
        """Return the latest stored report, or an empty report if none exists."""
        return read_report(self.spark, self.path)
