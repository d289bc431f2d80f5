"""Queries that build reports and their dashboard views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.order import ARRIVAL_ORDER
from tickwright.jobs.dashboard import Dashboard
from tickwright.jobs.documents import publish_documents, build_watchlist_documents
from tickwright.jobs.market import MarketPipeline
from tickwright.jobs.refresh import StockSelector, DailyReports, most_watched_selector
from tickwright.jobs.report import ReportJob
from tickwright.operators import panels
from tickwright.operators.bands import bollinger
from tickwright.operators.forecast import forecast
from tickwright.operators.live import live_stats
from tickwright.plans.joins import lookup_join
from tickwright.plans.scratch import create_scratch_folder
from tickwright.queries.inputs import feed_ticks, history_ticks, messages, watchlists
from tickwright.sources.history import write_lines
from tickwright.sources.results import Report, write_snapshot
from tickwright.sources.stores import VersionedStore
from tickwright.sources.tables import read_table, stream_table
from tickwright.sources.topics import FolderTopic, split_by_offset_range

_STOCK_METRICS = (
    "descriptive.count",
    "descriptive.mean",
    "descriptive.std",
    "bollinger.current_price",
    "bollinger.signal",
)

# The representative metric to extract from each array in the market document.
_DOCUMENT_METRICS = {
    "stocks": "current_price",
    "descriptive": "mean",
    "predictions": "data_points",
    "bollinger": "current_price",
    "trends": "first_price",
}


def batch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON report from the archived CSV files, and return its key metrics per stock."""
    folder = create_scratch_folder(spark, "report")
    write_lines(read_table(spark, data_dir, "archive_lines"), f"{folder}/history")
    job = ReportJob(spark, folder)
    job.run(f"{folder}/history")
    report = job.read()
    total_rows = report.summary.select("total_rows").scalar().alias("total_rows")
    return report.stocks.select(
        "stock",
        total_rows,
        *_STOCK_METRICS,
        "predictions.predicted_next",
        "trends.trend",
    )


def batch_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a daily report for each date with new history data, and return all of the reports."""
    reports = _editions(spark, data_dir)
    stocks = lookup_join(
        reports.stocks, reports.summary.select("run_date", "total_rows"), ["run_date"]
    )
    min_max_columns = ("descriptive.min", "descriptive.max")
    return stocks.select(
        "run_date",
        "stock",
        "total_rows",
        *_STOCK_METRICS[:3],
        *min_max_columns,
        *_STOCK_METRICS[3:],
    )


def full_report_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily reports that correlate the seven most watched stocks; return forecasts, slopes and correlations."""
    reports = _editions(
        spark, data_dir, most_watched_selector(watchlists(spark, data_dir))
    )
    unpivot_expr = "stack(2, 'predictions', predictions.predicted_next, 'trends', trends.slope) AS (section, figure)"
    pairs = reports.pairs.selectExpr(
        "run_date",
        "'correlation' AS section",
        "stock_a AS stock",
        "stock_b",
        "correlation AS figure",
    )
    return pairs.unionByName(
        reports.stocks.selectExpr("run_date", "stock", "'' AS stock_b", unpivot_expr)
    )


def watchlist_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a nested report document per watchlist, and return the key metrics for each of its stocks."""
    documents = build_watchlist_documents(
        history_ticks(spark, data_dir), watchlists(spark, data_dir)
    )
    published = publish_documents(documents, create_scratch_folder(spark, "documents"))
    positions = F.expr("sequence(1, size(stocks))")
    members = published.withColumn("stock_position", positions).selectExpr(
        "watchlist_id",
        "total_rows",
        "correlation.status AS correlation_status",
        "inline(arrays_zip(stock_position, descriptive, bollinger))",
    )
    return members.select(
        "watchlist_id",
        "stock_position",
        "descriptive.stock",
        "total_rows",
        *_STOCK_METRICS,
        "correlation_status",
    )


def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a topic snapshot and a history report, merge them, and return the headline metrics."""
    return _build_dashboard(spark, data_dir, with_document=False).headline()


def market_payload_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full payload as one JSON document, and return one metric from each per-stock entry."""
    dashboard = _build_dashboard(spark, data_dir, with_document=True)
    entry_schema = "stock string, " + ", ".join(
        f"{name} double" for name in set(_DOCUMENT_METRICS.values())
    )
    entries = dashboard.document_entries().filter(
        F.col("section").isin(*_DOCUMENT_METRICS)
    )
    metrics = (
        F.when(F.col("section") == name, F.col(f"entry.{field}"))
        for name, field in _DOCUMENT_METRICS.items()
    )
    return entries.withColumn("entry", F.from_json("entry", entry_schema)).select(
        "section",
        "entry_no",
        "entry.stock",
        F.coalesce(*metrics).alias("figure"),
        dashboard.headline().select("total_messages").scalar().alias("total_messages"),
    )


def symbol_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live stock's price, z-score and trend with its historical Bollinger bands."""
    return panels.symbol_cards(
        _compute_feed_snapshot(spark, data_dir),
        bollinger(history_ticks(spark, data_dir)),
    )


def forecast_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live stock's price with the next price predicted from the history."""
    return panels.forecast_panel(
        _compute_feed_snapshot(spark, data_dir),
        forecast(history_ticks(spark, data_dir)),
    )


def watchlist_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's dashboard KPIs: live message, stock and anomaly counts."""
    return panels.watchlist_kpis(
        _compute_feed_snapshot(spark, data_dir), watchlists(spark, data_dir)
    )


def feed_to_mover_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history, snapshot and report stages on the topic, and return the three top-mover cards."""
    pipeline = MarketPipeline(
        spark,
        create_scratch_folder(spark, "market"),
        min_report_rows=1,
        with_alerts=False,
    )
    return pipeline.catch_up(stream_table(spark, data_dir, "tick_messages"))


def snapshot_push_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages concurrently while replaying the topic, and return the headline metrics of every push.

    The number of pushes depends on timing. The last one covers the whole topic.
    """
    folder = create_scratch_folder(spark, "market")
    pipeline = MarketPipeline(spark, folder, with_alerts=False)
    topic = FolderTopic(f"{folder}/topic")
    with pipeline.running(pipeline.live.subscribe(topic)) as queries:
        for batch in split_by_offset_range(messages(spark, data_dir), 2):
            topic.publish(batch)
            for query in queries:
                query.processAllAvailable()
    return pipeline.dashboard.headlines()


def _editions(
    spark: SparkSession, data_dir: str, correlated: StockSelector | None = None
) -> Report:
    reports = DailyReports(spark, create_scratch_folder(spark, "editions"), correlated)
    if failed_dates := reports.refresh(history_ticks(spark, data_dir)):
        raise RuntimeError(
            f"No edition could be published for {', '.join(map(str, failed_dates))}"
        )
    return reports.read_all()


def _build_dashboard(
    spark: SparkSession, data_dir: str, with_document: bool
) -> Dashboard:
    folder = create_scratch_folder(spark, "dashboard")
    write_snapshot(
        _compute_feed_snapshot(spark, data_dir),
        VersionedStore(spark, f"{folder}/snapshot"),
    )
    ReportJob(spark, folder).run_on(history_ticks(spark, data_dir))
    started_at, as_of = (
        messages(spark, data_dir).agg(agg_fn("broker_ts")).scalar()
        for agg_fn in (F.min, F.max)
    )
    dashboard = Dashboard(spark, folder, with_document)
    dashboard.publish(dashboard.load(started_at, as_of))
    return dashboard


def _compute_feed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_stats(feed_ticks(spark, data_dir), order=ARRIVAL_ORDER)
