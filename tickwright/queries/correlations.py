"""Queries for correlations between stocks."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import correlation, network, pairs, peers
from tickwright.operators.ticks import busiest_stocks, symbols
from tickwright.queries.inputs import history_ticks, watchlists


def watchlist_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each watchlist's stocks over the five-second buckets in which all of them traded."""
    return correlation.correlate(
        history_ticks(spark, data_dir), watchlists(spark, data_dir)
    ).pairs


def correlation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each watchlist's stocks overlap enough to be correlated, and which is sparsest."""
    return correlation.correlation_status(
        history_ticks(spark, data_dir), watchlists(spark, data_dir)
    )


def correlation_bucket_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum bucket width at which each watchlist has enough complete buckets to be correlated."""
    return correlation.min_bucket_widths(
        history_ticks(spark, data_dir), watchlists(spark, data_dir)
    )


def busiest_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the seven most active stocks over the complete rows of the price matrix."""
    ticks = history_ticks(spark, data_dir)
    return correlation.correlate_stocks(ticks, busiest_stocks(ticks)).pairs


def daily_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily correlations of stocks that share a watchlist, using pairwise-complete observations."""
    return pairs.daily_correlation(
        history_ticks(spark, data_dir), _watched_pairs(spark, data_dir)
    )


def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations of half-hourly price changes for stocks that share a watchlist."""
    return pairs.lead_lag(
        history_ticks(spark, data_dir), _watched_pairs(spark, data_dir)
    )


def leader_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stock, find which of the seven most active stocks has the highest absolute correlation with it."""
    return pairs.most_correlated_leader(history_ticks(spark, data_dir))


def correlated_peers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's five most correlated peers across the market using hashing."""
    return peers.correlated_peers(history_ticks(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watched stocks into connected components, with strong correlations as edges."""
    ticks = history_ticks(spark, data_dir)
    watched_stocks = symbols(ticks).join(symbols(watchlists(spark, data_dir)), "stock")
    return network.correlation_groups(
        watched_stocks,
        network.change_correlations(ticks, _watched_pairs(spark, data_dir)),
    )


def correlation_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum spanning forest of the watched stocks' correlation graph, for a readable market map."""
    ticks = history_ticks(spark, data_dir)
    return network.maximum_spanning_forest(
        network.change_correlations(ticks, _watched_pairs(spark, data_dir))
    )


def _watched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.watched_pairs(watchlists(spark, data_dir))
