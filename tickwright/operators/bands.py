"""Bollinger band calculation and breakout detection."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions import signals
from tickwright.functions.numeric import round_half_up
from tickwright.functions.order import TICK_ORDER, SortColumns, first_by
from tickwright.functions.signals import BAND_NUM_STD, BREAKOUT_DOWN, BREAKOUT_UP
from tickwright.functions.times import ts_us
from tickwright.operators.summaries import running_stats
from tickwright.operators.ticks import RECENT_TICKS
from tickwright.plans import measures
from tickwright.plans.joins import lookup_join
from tickwright.plans.series import Series

NO_BANDS = "NO_BANDS"
BAND_COLUMNS = (
    "upper_band",
    "lower_band",
    "middle_band",
    "band_width",
    "current_price",
    "signal",
)

# Tolerance for comparisons with unrounded bands, so floating-point error does not trigger a breakout.
BAND_TOLERANCE = 1e-6


def with_bands(stats: DataFrame, k: float = BAND_NUM_STD) -> DataFrame:
    """Add band columns and the current price's breakout `signal` to finalized statistics."""
    stats_with_bands = stats.withColumns(
        signals.band_columns("avg_price", "volatility", k)
    )
    return stats_with_bands.withColumn(
        "signal", signals.breakout("current_price", "lower_band", "upper_band")
    )


def bollinger(
    ticks: DataFrame, k: float = BAND_NUM_STD, order: SortColumns = TICK_ORDER
) -> DataFrame:
    """Compute bands `k` standard deviations around each stock's full-history mean, and its latest signal."""
    return with_bands(running_stats(ticks, order=order), k).select(
        "stock", *BAND_COLUMNS
    )


def price_with_bands(ticks: DataFrame, bands: DataFrame) -> DataFrame:
    """Join each tick to its stock's bands and add a breakout signal (`NO_BANDS` for unmatched ticks)."""
    band_lookup = bands.select("stock", "lower_band", "middle_band", "upper_band")
    breakout = signals.breakout(round_half_up("price"), "lower_band", "upper_band")
    signal = F.when(F.isnull("middle_band"), NO_BANDS).otherwise(breakout)
    return lookup_join(ticks, band_lookup, ["stock"], "left").withColumn(
        "signal", signal
    )


def rolling_bands(
    ticks: DataFrame, n: int = RECENT_TICKS, k: float = BAND_NUM_STD
) -> DataFrame:
    """Add unrounded rolling bands and a signal over each stock's last `n` ticks, including the current row."""

    def add_rolling_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(1 - n, Window.currentRow)
        return df.withColumns(
            {
                "band_ticks": F.count("*").over(frame).cast("int"),
                "middle_band": F.avg("price").over(frame),
                "reach": F.zeroifnull(F.stddev_samp("price").over(frame)) * k,
            }
        )

    rolling_stats = Series.of(ticks).sliding(add_rolling_stats, before=n - 1).rows
    lower = F.expr("middle_band - reach")
    upper = F.expr("middle_band + reach")
    signal = signals.breakout("price", lower - BAND_TOLERANCE, upper + BAND_TOLERANCE)
    return rolling_stats.withColumns(
        {"lower_band": lower, "upper_band": upper, "signal": signal}
    ).drop("reach")


def breakout_episodes(ticks: DataFrame, bands: DataFrame) -> DataFrame:
    """Return one row per maximal run of a stock's consecutive ticks with the same breakout direction.

    Uses gaps-and-islands grouping: the running count of ticks with any other signal is constant within
    a run and differs between runs, so it serves as the episode's grouping key.
    """
    signal = F.col("signal")
    series = Series.of(price_with_bands(ticks, bands).select(*ticks.columns, "signal"))
    running_counts = series.scan(
        running={
            "not_up": measures.count(signal != BREAKOUT_UP),
            "not_down": measures.count(signal != BREAKOUT_DOWN),
        }
    )
    is_up = signal == BREAKOUT_UP
    return (
        running_counts.rows.filter(signal.isin(BREAKOUT_UP, BREAKOUT_DOWN))
        .groupBy(
            "stock",
            "signal",
            F.when(is_up, F.col("not_up")).otherwise(F.col("not_down")),
        )
        .agg(
            first_by("seq").alias("start_seq"),
            ts_us(F.min("ts"), "start_ts_us"),
            ts_us(F.max("ts"), "end_ts_us"),
            F.count("*").alias("tick_count"),
            F.when(is_up, F.max("price")).otherwise(F.min("price")).alias("peak_price"),
        )
        .select(
            "start_seq",
            "stock",
            "signal",
            "start_ts_us",
            "end_ts_us",
            "tick_count",
            "peak_price",
        )
    )
