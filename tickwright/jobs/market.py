"""The end-to-end pipeline: from the topic to the history and snapshot, then the report and dashboard."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwright.jobs.dashboard import Dashboard
from tickwright.jobs.report import MIN_REPORT_ROWS, ReportJob
from tickwright.sources.messages import decode_ticks
from tickwright.streaming.base import BATCH_INTERVAL, DEFAULT_SESSION, await_all
from tickwright.streaming.feeds import Alerts
from tickwright.streaming.live import LiveJob

logger = logging.getLogger(__name__)

# How often the report is rebuilt and the payload is pushed.
REPORT_INTERVAL_SECONDS = 10.0
PUSH_INTERVAL_SECONDS = 2.0


def repeat(action: Callable[[], object], seconds: float, stop: Event) -> None:
    """Run `action` at the given interval until `stop` is set. Failures are logged and retried on the next run."""
    while not stop.is_set():
        start_time = time.monotonic()
        try:
            action()
        except Exception:
            logger.exception("The run failed; its last result stays in place")
        stop.wait(start_time + seconds - time.monotonic())


@contextmanager
def _repeat_in_background(
    action: Callable[[], object], seconds: float
) -> Iterator[None]:
    stop = Event()
    with ThreadPoolExecutor(max_workers=1) as pool:
        pool.submit(repeat, action, seconds, stop)
        try:
            yield
        finally:
            stop.set()


class MarketPipeline:
    """Orchestrates the live job, alerts, report and dashboard, which exchange data through a shared folder.

    The snapshot and report are displayed together, so both use prices at the history's precision. Breakout
    alerts use the bands from the latest report available when a tick arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session: str = DEFAULT_SESSION,
        min_report_rows: int = MIN_REPORT_ROWS,
        correlated: Sequence[str] | None = None,
        with_alerts: bool = True,
    ):
        self.live = LiveJob(spark, folder, session, as_archived=True)
        self.alerts = Alerts(spark, folder, session) if with_alerts else None
        self.report = ReportJob(
            spark, folder, min_rows=min_report_rows, correlated=correlated
        )
        self.dashboard = Dashboard(spark, folder)
        self._batches_reported: int | None = None

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Run each stage once, in order, on the available messages and return the top-mover cards."""
        with self._streaming(messages, interval=None) as queries:
            await_all(queries)
        self._report_on_history()
        return self.dashboard.mover_cards()

    @contextmanager
    def running(
        self,
        messages: DataFrame,
        interval: str | None = BATCH_INTERVAL,
        report_seconds: float = REPORT_INTERVAL_SECONDS,
        push_seconds: float = PUSH_INTERVAL_SECONDS,
    ) -> Iterator[list[StreamingQuery]]:
        """Run the stages concurrently, each on its own interval, for the duration of a `with` block.

        Yields the streaming queries. On normal exit, builds a final report while pushes continue and then pushes
        a final payload, so the stored output covers everything the live job has processed.
        """
        push_payload = partial(self.dashboard.push, datetime.now(UTC))
        with _repeat_in_background(push_payload, push_seconds):
            with _repeat_in_background(
                self._report_on_history, report_seconds
            ), self._streaming(messages, interval) as queries:
                yield queries
            self._report_on_history()
        push_payload()

    @contextmanager
    def _streaming(
        self, messages: DataFrame, interval: str | None
    ) -> Iterator[list[StreamingQuery]]:
        queries = self.live.start(messages, interval)
        try:
            if self.alerts:
                queries.append(self.alerts.start(decode_ticks(messages), interval))
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _report_on_history(self) -> None:
        """Rebuild the report, skipping it if no batches have been archived since this instance's last rebuild."""
        batch_count = self.live.archive.batches_appended
        if batch_count != self._batches_reported:
            self.report.run(self.live.archive.path)
            self._batches_reported = batch_count
