"""Queries for stock statistics and rankings."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.jobs.models import PriceSketches
from tickwright.operators import descriptive, learning, live, movers, sessions, sketches
from tickwright.plans.scratch import create_scratch_folder
from tickwright.queries.inputs import history_ticks, messages, watchlists
from tickwright.sources.tables import read_table


def live_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's running statistics and signals, including its current anomaly flag and trend."""
    return live.live_stats(history_ticks(spark, data_dir))


def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stock's price distribution: moments, min, max, approximate percentiles and spread."""
    return descriptive.describe(history_ticks(spark, data_dir))


def price_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price percentiles per stock, regardless of tick count."""
    return descriptive.quantiles(history_ticks(spark, data_dir), exact=True)


def percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily price sketches, and estimate weekly and all-time percentiles from the sketches alone."""
    sketch_store = PriceSketches(spark, create_scratch_folder(spark, "sketches"))
    sketch_store.update(history_ticks(spark, data_dir))
    return sketch_store.percentiles()


def active_stocks_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active stocks per hour, per day and overall."""
    return sketches.active_stocks(history_ticks(spark, data_dir))


def busiest_stocks_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters (stocks with at least 1% of its ticks), with estimated counts."""
    return sketches.heavy_hitter_stocks(history_ticks(spark, data_dir))


def session_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the final snapshot of each stream session from the history."""
    stream_sessions = read_table(spark, data_dir, "stream_sessions")
    metrics = (
        "total_ticks",
        "avg_price",
        "min_price",
        "max_price",
        "volatility",
        "current_price",
    )
    snapshots = sessions.session_snapshots(
        history_ticks(spark, data_dir), stream_sessions
    )
    return snapshots.select("session_id", "stock", *metrics, "z_score", "is_anomaly")


def session_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stream session's uptime and its message, stock and anomaly counts."""
    return sessions.session_kpis(
        messages(spark, data_dir), read_table(spark, data_dir, "stream_sessions")
    )


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs and trend counts as of the end of each hour."""
    return live.kpi_history(history_ticks(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stocks across the market whose latest price deviates most from their mean."""
    ranked = movers.top_movers(live_stats(spark, data_dir))
    return ranked.select(
        "mover_rank", "stock", "current_price", "momentum", "z_score", "trend"
    )


def watchlist_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movers by momentum for each watchlist."""
    ranked = movers.watchlist_top_movers(
        live_stats(spark, data_dir), watchlists(spark, data_dir)
    )
    return ranked.select(
        "watchlist_id", "mover_rank", "stock", "current_price", "momentum", "trend"
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top three gainers and losers by percentage change."""
    return movers.daily_top_movers(history_ticks(spark, data_dir))


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stocks daily by coefficient of variation, and include their previous rank."""
    return movers.volatility_ranking(history_ticks(spark, data_dir))


def stock_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into five clusters by volatility, drift and current z-score."""
    return learning.cluster_profiles(
        learning.stock_profiles(history_ticks(spark, data_dir))
    )
