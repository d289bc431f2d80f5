"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tickwright import schemas
from tickwright.jobs.dashboard import Dashboard
from tickwright.jobs.documents import publish_documents, build_watchlist_documents
from tickwright.jobs.history import (
    RETAINED_DATES,
    CleanHistory,
    CompactedHistory,
    MergedHistory,
    RetainedHistory,
)
from tickwright.jobs.market import (
    PUSH_INTERVAL_SECONDS,
    REPORT_INTERVAL_SECONDS,
    MarketPipeline,
    repeat,
)
from tickwright.jobs.models import ForecastModels, PriceSketches
from tickwright.jobs.refresh import DailyReports
from tickwright.jobs.report import ReportJob
from tickwright.jobs.sessions import SessionMarket
from tickwright.operators.bands import bollinger
from tickwright.operators.buckets import BUCKET_SECONDS
from tickwright.operators.pairs import watched_pairs
from tickwright.operators.ticks import filter_by_symbols, valid_ticks
from tickwright.queries.catalog import all_queries
from tickwright.session import build_session
from tickwright.sources.history import HISTORY_ORDER, read_lines
from tickwright.sources.messages import decode_ticks, encode_ticks
from tickwright.sources.topics import DEFAULT_SERVERS, DEFAULT_TOPIC, LATEST, open_topic
from tickwright.streaming import feeds, trackers, windows
from tickwright.streaming.base import (
    BATCH_INTERVAL,
    DEFAULT_SESSION,
    StreamJob,
    await_all,
)
from tickwright.streaming.correlation import PairCorrelationJob
from tickwright.streaming.live import LiveJob
from tickwright.streaming.recovery import RecoverableLiveJob

logger = logging.getLogger(__name__)

Args = argparse.Namespace

_TICK_STREAM_JOBS = {
    "alerts": feeds.Alerts,
    "dedupe": feeds.Dedupe,
    "trend": trackers.RecentTrend,
    "forecast": trackers.Forecast,
    "buckets": windows.BucketPrices,
    "sliding": windows.SlidingStats,
    "spells": windows.ActivitySpells,
}

_OPTIONS = {
    "job": {"choices": list(_TICK_STREAM_JOBS)},
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--folder": {
        "required": True,
        "help": "where the job keeps its outputs and checkpoints",
    },
    "--ticks": {
        "required": True,
        "help": "Parquet table with seq, stock, price and ts",
    },
    "--watchlists": {
        "required": True,
        "help": "Parquet table with watchlist_id and stock",
    },
    "--history": {"required": True, "help": "folder of CSV files, or one file"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "--topic": {
        "type": open_topic,
        "default": f"kafka://{DEFAULT_SERVERS}/{DEFAULT_TOPIC}",
        "help": "kafka://servers/name?option=value, or a folder (default: %(default)s)",
    },
    "--starting-offsets": {
        "default": LATEST,
        "help": "where a new job joins the topic (default: %(default)s)",
    },
    "--interval": {
        "default": BATCH_INTERVAL,
        "help": "time between micro-batches (default: %(default)s)",
    },
    "--session": {
        "default": DEFAULT_SESSION,
        "help": "a new name starts the live statistics afresh",
    },
    "--once": {"action": "store_true", "help": "process what has arrived and exit"},
    "--compacted": {
        "action": "store_true",
        "help": "the history is a folder that `compact` wrote",
    },
    "--document": {
        "action": "store_true",
        "help": "also write the payload as one nested JSON document",
    },
    "--every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep running at this pace",
    },
    "--report-every": {
        "type": float,
        "metavar": "SECONDS",
        "default": REPORT_INTERVAL_SECONDS,
    },
    "--push-every": {
        "type": float,
        "metavar": "SECONDS",
        "default": PUSH_INTERVAL_SECONDS,
    },
    "--bucket-seconds": {
        "type": int,
        "default": BUCKET_SECONDS,
        "help": "width of the correlation buckets",
    },
    "--correlate": {
        "nargs": "+",
        "metavar": "STOCK",
        "help": "the stocks of the correlation section (default: all)",
    },
    "--sessions": {
        "required": True,
        "help": "Parquet table with session_id, started_at and stopped_at",
    },
    "--keep-dates": {
        "type": int,
        "default": RETAINED_DATES,
        "help": "dates that keep their ticks (default: %(default)s)",
    },
}


def publish(spark: SparkSession, args: Args) -> None:
    """Publish stored ticks to a topic."""
    args.topic.publish(encode_ticks(_read_valid_ticks(spark, args)))


def live(spark: SparkSession, args: Args) -> None:
    """Stream a topic into the CSV history and the JSON snapshot."""
    job = LiveJob(spark, args.folder, args.session)
    job.run(
        job.subscribe(args.topic, args.starting_offsets), _get_trigger_interval(args)
    )


def report(spark: SparkSession, args: Args) -> None:
    """Write the batch report from a CSV or compacted history."""
    job = ReportJob(spark, args.folder, args.bucket_seconds, correlated=args.correlate)

    def run_report() -> None:
        if args.compacted:
            written = job.run_on(
                CompactedHistory(spark, args.history).ticks.read(), order=HISTORY_ORDER
            )
        else:
            written = job.run(args.history)
        if not written:
            logger.warning(
                "No report was written: %s is missing or has too few ticks",
                args.history,
            )

    _run_once_or_repeat(run_report, args.every)


def dashboard(spark: SparkSession, args: Args) -> None:
    """Merge the stored snapshot and report into the dashboard's payload."""
    job = Dashboard(spark, args.folder, args.document)
    started_at = datetime.now(UTC)
    _run_once_or_repeat(lambda: job.push(started_at), args.every)


def market(spark: SparkSession, args: Args) -> None:
    """Run the live, alerts, report and dashboard jobs concurrently in one application."""
    pipeline = MarketPipeline(
        spark, args.folder, args.session, correlated=args.correlate
    )
    messages = pipeline.live.subscribe(args.topic, args.starting_offsets)
    with pipeline.running(
        messages, _get_trigger_interval(args), args.report_every, args.push_every
    ) as queries:
        await_all(queries)


def sessions(spark: SparkSession, args: Args) -> None:
    """Maintain the history, snapshot, daily reports and alerts for the given sessions, using broker timestamps."""
    job = SessionMarket(
        spark,
        args.folder,
        spark.read.schema(schemas.STREAM_SESSIONS).parquet(args.sessions),
    )
    _run_message_stream(job, args)


def recover(spark: SparkSession, args: Args) -> None:
    """Replay missed offsets that the topic still retains, then stream it into the history and snapshot."""
    job = RecoverableLiveJob(spark, args.folder)
    # Finish any interrupted replay or micro-batch before consuming new messages.
    job.replay(args.topic.retained(spark), job.missed.read())
    job.catch_up(job.subscribe(args.topic, args.starting_offsets))
    job.recover(args.topic.retained(spark))
    _run_message_stream(job, args)


def stream(spark: SparkSession, args: Args) -> None:
    """Run a streaming job whose only input is the topic."""
    _run_tick_stream(_TICK_STREAM_JOBS[args.job](spark, args.folder), args)


def breakouts(spark: SparkSession, args: Args) -> None:
    """Check live ticks against Bollinger bands computed from stored ticks."""
    _run_tick_stream(
        feeds.BandBreakoutsJob(
            spark, args.folder, bollinger(_read_valid_ticks(spark, args))
        ),
        args,
    )


def pairs(spark: SparkSession, args: Args) -> None:
    """Continuously update correlations for stock pairs that share a watchlist."""
    stock_pairs = watched_pairs(_read_watchlists(spark, args))
    _run_tick_stream(
        PairCorrelationJob(spark, args.folder, stock_pairs, args.bucket_seconds), args
    )


def statistics(spark: SparkSession, args: Args) -> None:
    """Seed per-stock statistics from stored ticks, then update them from the stream."""
    job = trackers.SeededStatistics(spark, args.folder)
    job.seed(_read_valid_ticks(spark, args))
    _run_message_stream(job, args)


def compact(spark: SparkSession, args: Args) -> None:
    """Rewrite a CSV history as Parquet, partitioned by date."""
    CompactedHistory(spark, args.folder).compact(read_lines(spark, args.history))


def retain(spark: SparkSession, args: Args) -> None:
    """Store ticks by date and replace those outside the retention period with daily summaries."""
    history = RetainedHistory(spark, args.folder)
    history.store(_read_valid_ticks(spark, args))
    history.expire(args.keep_dates)


def clean(spark: SparkSession, args: Args) -> None:
    """Write stored ticks with invalid rows and duplicates removed."""
    CleanHistory(spark, args.folder).rebuild(_read_raw_ticks(spark, args))


def backfill(spark: SparkSession, args: Args) -> None:
    """Merge a topic's retained messages into a copy of the stored ticks."""
    history = MergedHistory(spark, args.folder)
    history.seed(_read_valid_ticks(spark, args))
    history.merge(args.topic.retained(spark))


def editions(spark: SparkSession, args: Args) -> None:
    """Publish the full report as of each date to the dashboard's report folder."""
    stock_filter = args.correlate and (
        lambda stocks: filter_by_symbols(stocks, args.correlate)
    )
    job = DailyReports(
        spark, f"{args.folder}/report", stock_filter, args.bucket_seconds
    )
    if failed_dates := job.refresh(_read_valid_ticks(spark, args)):
        raise SystemExit(
            f"No edition could be published for {', '.join(map(str, failed_dates))}"
        )


def documents(spark: SparkSession, args: Args) -> None:
    """Write one nested report document per watchlist."""
    publish_documents(
        build_watchlist_documents(
            _read_valid_ticks(spark, args), _read_watchlists(spark, args)
        ),
        args.folder,
    )


def train(spark: SparkSession, args: Args) -> None:
    """Fit and store a forecast model for each stock."""
    ForecastModels(spark, args.folder).train(_read_valid_ticks(spark, args))


def sketch(spark: SparkSession, args: Args) -> None:
    """Update the stored daily price sketches for new and changed dates."""
    PriceSketches(spark, args.folder).update(_read_valid_ticks(spark, args))


def query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query on a data folder."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


_STREAMING_OPTIONS = (
    "--topic",
    "--folder",
    "--starting-offsets",
    "--interval",
    "--once",
)

_COMMANDS = {
    publish: ("--ticks", "--topic"),
    live: (*_STREAMING_OPTIONS, "--session"),
    report: (
        "--history",
        "--compacted",
        "--folder",
        "--bucket-seconds",
        "--correlate",
        "--every",
    ),
    dashboard: ("--folder", "--document", "--every"),
    market: (
        *_STREAMING_OPTIONS,
        "--session",
        "--correlate",
        "--report-every",
        "--push-every",
    ),
    sessions: ("--sessions", *_STREAMING_OPTIONS),
    recover: _STREAMING_OPTIONS,
    stream: ("job", *_STREAMING_OPTIONS),
    breakouts: ("--ticks", *_STREAMING_OPTIONS),
    pairs: ("--watchlists", "--bucket-seconds", *_STREAMING_OPTIONS),
    statistics: ("--ticks", *_STREAMING_OPTIONS),
    compact: ("--history", "--folder"),
    retain: ("--ticks", "--folder", "--keep-dates"),
    clean: ("--ticks", "--folder"),
    backfill: ("--ticks", "--topic", "--folder"),
    editions: ("--ticks", "--folder", "--bucket-seconds", "--correlate"),
    documents: ("--ticks", "--watchlists", "--folder"),
    train: ("--ticks", "--folder"),
    sketch: ("--ticks", "--folder"),
    query: ("name", "--data", "--output"),
}


def parse_args(argv: Sequence[str] | None = None) -> Args:
    """Parse command-line arguments, setting `run` to the selected subcommand's handler."""
    parser = argparse.ArgumentParser(
        prog="tickwright", description="Analytics for price ticks on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the selected subcommand."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args.run(build_session(f"tickwright {args.run.__name__}"), args)


def _read_raw_ticks(spark: SparkSession, args: Args) -> DataFrame:
    return (
        spark.read.schema(schemas.TICKS)
        .parquet(args.ticks)
        .select("seq", "stock", "price", "ts")
    )


def _read_valid_ticks(spark: SparkSession, args: Args) -> DataFrame:
    return valid_ticks(_read_raw_ticks(spark, args))


def _read_watchlists(spark: SparkSession, args: Args) -> DataFrame:
    return spark.read.schema(schemas.WATCHLISTS).parquet(args.watchlists)


def _get_trigger_interval(args: Args) -> str | None:
    return None if args.once else args.interval


def _run_message_stream(job: StreamJob, args: Args) -> None:
    await_all(
        [
            job.start(
                job.subscribe(args.topic, args.starting_offsets),
                _get_trigger_interval(args),
            )
        ]
    )


def _run_tick_stream(job: StreamJob, args: Args) -> None:
    ticks = decode_ticks(job.subscribe(args.topic, args.starting_offsets))
    await_all([job.start(ticks, _get_trigger_interval(args))])


def _run_once_or_repeat(
    action: Callable[[], object], interval_seconds: float | None
) -> None:
    if interval_seconds is None:
        action()
    else:
        repeat(action, interval_seconds, stop=Event())
