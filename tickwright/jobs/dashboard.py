"""The dashboard payload: the live snapshot, headline KPIs and the batch report, if available."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.functions.times import elapsed_seconds
from tickwright.jobs.documents import document_entries, market_document_writer
from tickwright.operators.live import kpis
from tickwright.operators.panels import mover_cards
from tickwright.plans.scratch import scratch_scope
from tickwright.sources.folders import Folder
from tickwright.sources.results import (
    Report,
    ReportReader,
    make_json_parts_writer,
    read_latest_json,
    read_snapshot,
    write_report,
)
from tickwright.sources.stores import AppendTable, VersionedStore

READY, NO_BATCH_DATA = "ready", "no_batch_data"

# Number of payload versions retained for in-flight readers. Headline KPIs are retained indefinitely.
MAX_RETAINED_PAYLOADS = 60

Instant = datetime | Column


@dataclass(frozen=True)
class Payload:
    """A single row of headline KPIs, the snapshot rows and the batch report."""

    headline: DataFrame
    stocks: DataFrame
    report: Report


def build_payload(
    snapshot: DataFrame,
    report: Report,
    started_at: Instant,
    as_of: Instant | None = None,
) -> Payload:
    """Combine a snapshot and a report, either of which may be empty. Uptime is measured to `as_of` (default: now)."""
    now = F.current_timestamp() if as_of is None else F.lit(as_of)
    total_rows = report.summary.select("total_rows").scalar()
    headline = kpis(snapshot).withColumns(
        {
            "uptime_seconds": elapsed_seconds(F.lit(started_at), now),
            "batch_status": F.when(total_rows.isNull(), NO_BATCH_DATA).otherwise(READY),
            "batch_total_rows": total_rows,
            "batch_stocks": report.summary.select("stock_count").scalar(),
        }
    )
    return Payload(headline, snapshot, report)


class Dashboard:
    """Reads the snapshot and report from a folder and publishes payloads to the same folder.

    Each payload is a version under `payload/` containing `headline` and `stocks`. The report changes less often, so
    it is copied to `payload/batch/` only on change. An empty `batch-<number>` marker file links a payload to its copy.
    """

    def __init__(self, spark: SparkSession, folder: str, with_document: bool = False):
        """Set `with_document` to also write each payload as a single nested JSON document."""
        self.spark = spark
        self.folder = folder
        self.path = f"{folder}/payload"
        self._with_document = with_document
        self._versions = VersionedStore(spark, self.path, keep=MAX_RETAINED_PAYLOADS)
        self._batches = VersionedStore(
            spark, f"{self.path}/batch", keep=MAX_RETAINED_PAYLOADS
        )
        self._headlines = AppendTable(
            spark, f"{folder}/headlines", f"push_no bigint, {schemas.HEADLINE_KPIS}"
        )
        self._reports = ReportReader(spark, f"{folder}/report")
        self._copied: Report | None = None

    def load(self, started_at: Instant, as_of: Instant | None = None) -> Payload:
        """Build a payload from the latest stored results. The headline KPIs are evaluated eagerly, once."""
        payload = build_payload(
            self._snapshot(), self._reports.read(), started_at, as_of
        )
        return replace(
            payload, headline=self.spark.createDataFrame(payload.headline.toArrow())
        )

    def publish(self, payload: Payload) -> None:
        """Write a payload as JSON and append its KPIs to the headline history."""
        if payload.report is not self._copied:
            write_report(payload.report, self._batches)
            self._copied = payload.report

        def write_payload(path: str) -> None:
            make_json_parts_writer(
                {"headline": payload.headline, "stocks": payload.stocks}
            )(path)
            Folder(self.spark, f"{path}/batch-{self._batches.latest().number}").touch()
            if self._with_document:
                market_document_writer(
                    payload.headline, payload.stocks, payload.report
                )(f"{path}/document")

        with scratch_scope():
            self._versions.publish(write_payload)
        push_no = self._versions.latest().number + 1
        self._headlines.append(
            payload.headline.withColumn("push_no", F.lit(push_no).cast("long")),
            f"push-{push_no}",
        )

    def push(self, started_at: Instant) -> bool:
        """Publish the current payload. Return False without publishing if the snapshot is empty."""
        payload = self.load(started_at)
        if not payload.headline.first()["active_stocks"]:
            return False
        self.publish(payload)
        return True

    def headline(self) -> DataFrame:
        """Return the headline KPIs of the latest stored payload."""
        return read_latest_json(
            self.spark, self.path, schemas.HEADLINE_KPIS, "headline"
        )

    def headlines(self) -> DataFrame:
        """Return the headline KPIs of every payload published to this folder, with a 1-based `push_no`."""
        return self._headlines.read()

    def document_entries(self) -> DataFrame:
        """Return the array entries of the latest payload's document, which must exist."""
        return document_entries(self.spark, f"{self._versions.latest().path}/document")

    def mover_cards(self) -> DataFrame:
        """Return the stored snapshot's top movers, enriched with signals and forecasts from the stored report."""
        report = self._reports.read()
        return mover_cards(
            self._snapshot(), report.section("bollinger"), report.section("predictions")
        )

    def _snapshot(self) -> DataFrame:
        return read_snapshot(self.spark, f"{self.folder}/snapshot")
