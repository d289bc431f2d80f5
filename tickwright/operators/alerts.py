"""Tick-level alerts: new highs and lows, anomalies and band breakouts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions import moments, signals
from tickwright.functions.numeric import round_half_up
from tickwright.functions.order import TICK_ORDER, arrival_order
from tickwright.functions.signals import ANOMALY_Z_THRESHOLD
from tickwright.operators.bands import price_with_bands
from tickwright.operators.forecast import HORIZON
from tickwright.operators.summaries import with_earlier_prefix
from tickwright.plans import measures
from tickwright.plans.joins import lookup_join
from tickwright.plans.measures import Measure
from tickwright.plans.projections import with_fields_once
from tickwright.plans.ranking import top_k
from tickwright.plans.series import Series

SESSION_HIGH = "SESSION_HIGH"
SESSION_LOW = "SESSION_LOW"
ANOMALY = "ANOMALY"


def session_extremes(ticks: DataFrame, keys: Sequence[str] = ("stock",)) -> DataFrame:
    """Return the ticks strictly above or below all earlier prices for the same keys, with the previous extreme."""
    previous_extreme = F.expr("if(price > high, high, low)")
    return (
        Series.of(ticks, keys)
        .scan(before=_min_max_measures())
        .rows.select(
            *ticks.columns,
            _session_extreme_alert().alias("alert"),
            previous_extreme.alias("previous_extreme"),
        )
        .filter("alert IS NOT NULL")
    )


def anomaly_events(
    ticks: DataFrame, threshold: float = ANOMALY_Z_THRESHOLD
) -> DataFrame:
    """Return the ticks at which the live anomaly flag would have been set, with their point-in-time statistics."""
    return _detect_anomalies(Series.of(ticks), threshold)


def alerts(ticks: DataFrame, threshold: float = ANOMALY_Z_THRESHOLD) -> DataFrame:
    """Return one row per tick and `alert`: new highs and lows, anomalies and, on a stock's last tick, a breakout."""
    scanned = Series.of(ticks).scan(
        running={"moments": measures.price_moments()},
        before=_min_max_measures(),
        overall={"size": measures.count()},
    )
    bands = signals.band_columns("avg_price", "volatility")
    signal = signals.breakout(
        round_half_up("price"), bands["lower_band"], bands["upper_band"]
    )
    breakout = F.when(
        F.expr("ticks_so_far = size"), F.nullif(signal, F.lit(signals.WITHIN_BANDS))
    )
    return _listed(
        _with_z_score(scanned.rows),
        ticks.columns,
        _session_extreme_alert(),
        _anomaly_alert(threshold),
        breakout,
    )


def arrival_alerts(
    ticks: DataFrame,
    earlier: DataFrame,
    bands: DataFrame | None = None,
    keys: Sequence[str] = ("stock",),
    threshold: float = ANOMALY_Z_THRESHOLD,
) -> DataFrame:
    """Return high, low and anomaly alerts for ticks in arrival order, continuing from the summaries in `earlier`.

    If a stock has `bands`, ticks outside them also produce breakout alerts.
    """
    with_history = lookup_join(ticks, with_earlier_prefix(earlier, keys), keys, "left")
    scanned = Series.of(with_history, keys, arrival_order(ticks)).scan(
        running={"moments": measures.price_moments()}, before=_min_max_measures()
    )
    merged = scanned.rows.withColumns(
        {
            "moments": moments.merge_moments("earlier_moments", "moments"),
            "low": F.least("earlier_low", "low"),
            "high": F.greatest("earlier_high", "high"),
        }
    )
    tick_alerts = _listed(
        _with_z_score(merged),
        ticks.columns,
        _session_extreme_alert(),
        _anomaly_alert(threshold),
    )
    return (
        tick_alerts
        if bands is None
        else tick_alerts.unionByName(breakout_alerts(ticks, bands))
    )


def breakout_alerts(ticks: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the ticks outside their stock's bands, with the breakout direction as `alert`."""
    breakouts = price_with_bands(ticks, bands).filter(
        F.col("signal").isin(signals.BREAKOUT_UP, signals.BREAKOUT_DOWN)
    )
    return breakouts.select(*ticks.columns, F.col("signal").alias("alert"))


def post_anomaly_moves(
    ticks: DataFrame, horizon: int = HORIZON, threshold: float = ANOMALY_Z_THRESHOLD
) -> DataFrame:
    """Count the price outcomes `horizon` ticks after each anomaly, grouped by stock and side."""

    def add_later_price(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("later_price", F.lead("price", horizon).over(window))

    outcomes = {
        "reverted": "< 0",
        "continued": "> 0",
        "unchanged": "= 0",
        "unresolved": "IS NULL",
    }
    return (
        _detect_anomalies(
            Series.of(ticks).sliding(add_later_price, after=horizon), threshold
        )
        .withColumn("onward", F.expr("signum(z_score) * (later_price - price)"))
        .groupBy("stock", F.expr("if(z_score > 0, 'HIGH', 'LOW')").alias("side"))
        .agg(
            F.count("*").alias("anomaly_count"),
            *(
                F.expr(f"count_if(onward {condition}) AS {name}")
                for name, condition in outcomes.items()
            ),
        )
    )


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Return each stock's maximum percentage drawdown from its running peak, at the first tick that reached it.

    Stocks that never fall below a positive peak are omitted.
    """
    scanned = Series.of(ticks).scan(running={"peak_price": measures.maximum("price")})
    drawdowns = scanned.rows.withColumn(
        "drawdown_pct", signals.pct_change("peak_price", "price")
    )
    return top_k(
        drawdowns.filter("drawdown_pct < 0"),
        ["stock"],
        ["drawdown_pct", *TICK_ORDER],
        1,
    ).drop("rank")


def _min_max_measures() -> dict[str, Measure]:
    return {"low": measures.minimum("price"), "high": measures.maximum("price")}


def _session_extreme_alert() -> Column:
    return F.when(F.expr("price > high"), SESSION_HIGH).when(
        F.expr("price < low"), SESSION_LOW
    )


def _anomaly_alert(threshold: float) -> Column:
    return F.when(signals.is_anomaly("z_score", threshold), ANOMALY)


def _with_z_score(df: DataFrame) -> DataFrame:
    """Add the output statistics derived from each tick's running `moments`, and the z-score of its price."""
    stats = F.struct(
        F.col("moments.n").alias("ticks_so_far"),
        moments.rounded_mean("moments").alias("avg_price"),
        moments.rounded_std("moments").alias("volatility"),
    )
    z_score = signals.z_score(round_half_up("price"), "avg_price", "volatility")
    return with_fields_once(df, stats).withColumn("z_score", z_score)


def _detect_anomalies(series: Series, threshold: float) -> DataFrame:
    scanned = series.scan(running={"moments": measures.price_moments()})
    return (
        _with_z_score(scanned.rows)
        .filter(signals.is_anomaly("z_score", threshold))
        .drop("moments")
    )


def _listed(df: DataFrame, columns: list[str], *alert_exprs: Column) -> DataFrame:
    return df.select(
        *columns, F.explode_outer(F.array(*alert_exprs)).alias("alert")
    ).dropna(subset="alert")
