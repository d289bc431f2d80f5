"""Sessions (runs of the live job) and the outages between them.

A session covers `started_at <= time < stopped_at`, and is open-ended while `stopped_at` is null. Sessions
may overlap. Statistics are reset for each session.
"""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions.order import ARRIVAL_ORDER
from tickwright.functions.times import elapsed_seconds
from tickwright.operators.alerts import session_extremes
from tickwright.operators.live import kpis, live_stats
from tickwright.plans import measures
from tickwright.plans.joins import interval_join
from tickwright.plans.series import Series
from tickwright.sources.messages import decode_ticks

_SESSION_STOCK_KEYS = ("session_id", "stock")


def with_sessions(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join each tick to every session that contains its timestamp, adding `session_id`."""
    return interval_join(ticks, "ts", sessions, "started_at", "stopped_at").select(
        "session_id", *ticks.columns
    )


def session_highs_and_lows(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the new highs and lows within each session, ignoring prices from before it started."""
    return session_extremes(with_sessions(ticks, sessions), _SESSION_STOCK_KEYS)


def session_snapshots(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rebuild each session's final snapshot from the ticks whose timestamps fall within it."""
    return live_stats(with_sessions(ticks, sessions), _SESSION_STOCK_KEYS)


def session_kpis(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each session's KPIs from the messages that the broker received during it.

    The uptime of a running session is measured up to the latest message.
    """
    ticks = decode_ticks(messages, "broker_ts")
    session_ticks = interval_join(
        ticks, "broker_ts", sessions, "started_at", "stopped_at", times=messages
    )
    metrics = kpis(
        live_stats(session_ticks, _SESSION_STOCK_KEYS, ARRIVAL_ORDER), ["session_id"]
    )
    end_ts = F.coalesce("stopped_at", messages.agg(F.max("broker_ts")).scalar())
    return (
        sessions.join(metrics, "session_id", "left")
        .select(
            *metrics.columns,
            elapsed_seconds("started_at", end_ts).alias("uptime_seconds"),
        )
        .fillna(0)
    )


def outages(sessions: DataFrame) -> DataFrame:
    """Return the intervals from `down_from` to `down_until` that no session covers. Null means unbounded.

    Even the stop of a zero-length session begins a new interval.
    """
    has_duration = "stopped_at IS NULL OR started_at < stopped_at"
    starts = sessions.filter(has_duration).selectExpr(
        "started_at AS down_from", "1 AS step"
    )
    stops = sessions.filter("stopped_at IS NOT NULL").selectExpr(
        "stopped_at", f"if({has_duration}, -1, 0)"
    )
    start_sentinel = sessions.sparkSession.range(1).selectExpr("timestamp(NULL)", "0")
    deltas = (
        starts.union(stops)
        .union(start_sentinel)
        .groupBy("down_from")
        .agg(F.sum("step").alias("step"))
    )

    def add_interval_end(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumn("down_until", F.lead("down_from").over(window))

    timeline = Series.of_all(deltas, order=("down_from",)).sliding(
        add_interval_end, after=1
    )
    session_counts = timeline.scan(running={"open_sessions": measures.total("step")})
    return session_counts.rows.filter("open_sessions = 0").select(
        "down_from", "down_until"
    )


def missed_messages(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the number of missed ticks and the offset range to replay, per outage and stock.

    An outage is identified by its start in epoch microseconds, or 0 for the time before the first session.
    """
    ticks = decode_ticks(messages, "broker_ts")
    missed = interval_join(
        ticks, "broker_ts", outages(sessions), "down_from", "down_until", times=messages
    )
    return missed.groupBy(
        F.zeroifnull(F.unix_micros("down_from")).alias("outage_start_us"), "stock"
    ).agg(
        F.count("*").alias("missed_ticks"),
        F.min("seq").alias("first_offset"),
        F.max("seq").alias("last_offset"),
    )
