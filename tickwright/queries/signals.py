"""Queries for Bollinger bands, trends and alerts."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.times import ts_us
from tickwright.operators import alerts, bands, robust, sessions, trend
from tickwright.queries.inputs import history_ticks
from tickwright.sources.tables import read_table

_BAND_COLUMNS = ("lower_band", "middle_band", "upper_band", "signal")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bands two standard deviations from each stock's mean, and flag a latest price outside them."""
    return bands.bollinger(history_ticks(spark, data_dir))


def price_with_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tick with its stock's bands, for a price chart with overlays."""
    ticks = history_ticks(spark, data_dir)
    ticks_with_bands = bands.price_with_bands(ticks, bands.bollinger(ticks))
    return ticks_with_bands.select("seq", "stock", ts_us(), "price", *_BAND_COLUMNS)


def rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add bands and a breakout signal to each tick, using a rolling 20-tick window per stock."""
    ticks_with_bands = bands.rolling_bands(history_ticks(spark, data_dir))
    return ticks_with_bands.select(
        "seq", "stock", ts_us(), "price", "band_ticks", *_BAND_COLUMNS
    )


def breakout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive ticks outside the bands into episodes, so that each breakout raises one alert."""
    ticks = history_ticks(spark, data_dir)
    return bands.breakout_episodes(ticks, bands.bollinger(ticks))


def clipped_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bands that are robust to price spikes by iteratively removing outliers until none remain."""
    return robust.clipped_bands(history_ticks(spark, data_dir))


def recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stock's trend from the slope of its last 20 ticks."""
    return trend.trend(history_ticks(spark, data_dir))


def trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks at which a stock's 20-tick trend label changed."""
    changes = trend.trend_changes(history_ticks(spark, data_dir))
    return changes.select("seq", "stock", ts_us(), "slope", "previous_trend", "trend")


def trend_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the momentum and slope trend labels agree across stocks."""
    return trend.label_agreement(history_ticks(spark, data_dir))


def session_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that set a new high or low for their stock."""
    extremes = alerts.session_extremes(history_ticks(spark, data_dir))
    return extremes.select(
        "seq", "stock", ts_us(), "price", "alert", "previous_extreme"
    )


def session_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new highs and lows within each stream session, as reported on its dashboard."""
    stream_sessions = read_table(spark, data_dir, "stream_sessions")
    extremes = sessions.session_highs_and_lows(
        history_ticks(spark, data_dir), stream_sessions
    )
    return extremes.select(
        "session_id", "seq", "stock", ts_us(), "price", "alert", "previous_extreme"
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's maximum peak-to-trough drawdown and when it occurred."""
    drawdowns = alerts.max_drawdown(history_ticks(spark, data_dir))
    return drawdowns.select(
        "stock", "seq", ts_us(), "peak_price", "price", "drawdown_pct"
    )


def anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks at which the live anomaly flag would have been set."""
    events = alerts.anomaly_events(history_ticks(spark, data_dir))
    return events.select(
        "seq",
        "stock",
        ts_us(),
        "price",
        "ticks_so_far",
        "avg_price",
        "volatility",
        "z_score",
    )


def alerts_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine new highs, new lows, anomalies and band breakouts into one alert feed."""
    return alerts.alerts(history_ticks(spark, data_dir)).select(
        "seq", "alert", "stock", ts_us(), "price"
    )


def anomaly_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the price move had reversed or continued five ticks after each anomaly."""
    return alerts.post_anomaly_moves(history_ticks(spark, data_dir))
