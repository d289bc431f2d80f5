"""Trading signals and their labels. Thresholds are exclusive: a value equal to one does not trigger it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions.numeric import (
    MILLIONTHS,
    DECIMAL_PLACES,
    ColumnOrName,
    as_column,
    millionths,
    round_half_up,
    rounded_ratio,
)

# Default signal thresholds.
ANOMALY_Z_THRESHOLD = 2.0
BAND_NUM_STD = 2.0
MOMENTUM_THRESHOLD = 1.0
SLOPE_THRESHOLD = 0.05
STRONG_CORRELATION = 0.7
MODERATE_CORRELATION = 0.4

# Dashboards depend on these exact label values.
UPTREND = "UPTREND"
DOWNTREND = "DOWNTREND"
SIDEWAYS = "SIDEWAYS"
BREAKOUT_UP = "BREAKOUT_UP"
BREAKOUT_DOWN = "BREAKOUT_DOWN"
WITHIN_BANDS = "WITHIN_BANDS"
STRONG = "STRONG"
MODERATE = "MODERATE"
WEAK = "WEAK"
POSITIVE, NEGATIVE = "POSITIVE", "NEGATIVE"

SLOPE_PLACES = 6


def coeff_variation(std: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return the standard deviation as a percentage of the mean, or 0 if the mean is not positive."""
    return rounded_ratio(100 * as_column(std), mean)


def momentum(price: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return the price minus its mean, rounded."""
    return round_half_up(as_column(price) - as_column(mean))


def z_score(price: ColumnOrName, mean: ColumnOrName, std: ColumnOrName) -> Column:
    """Return momentum divided by the standard deviation, or 0 if the standard deviation is not positive."""
    return rounded_ratio(momentum(price, mean), std)


def is_anomaly(z: ColumnOrName, threshold: float = ANOMALY_Z_THRESHOLD) -> Column:
    """Return whether the absolute z-score exceeds the threshold."""
    return F.abs(z) > threshold


def momentum_trend(
    value: ColumnOrName, threshold: float = MOMENTUM_THRESHOLD
) -> Column:
    """Derive the live trend label from momentum."""
    return _label_by_range(value, -threshold, threshold, DOWNTREND, SIDEWAYS, UPTREND)


def slope_trend(slope: ColumnOrName, threshold: float = SLOPE_THRESHOLD) -> Column:
    """Derive the batch trend label from the slope of recent ticks."""
    return _label_by_range(slope, -threshold, threshold, DOWNTREND, SIDEWAYS, UPTREND)


def tick_slope(
    count: Column, price_sum: Column, age_weighted_sum: Column, min_ticks: int
) -> Column:
    """Return the rounded least-squares slope per tick of consecutive prices, or 0 for fewer than `min_ticks`.

    Both sums are in millionths. `age_weighted_sum` weights each price by the number of ticks after it.
    This keeps all intermediate values integral until the final division.
    """
    n = count.cast("double")
    slope = (
        ((n - 1) * price_sum - 2 * age_weighted_sum)
        * 6
        / (n * (n * n - 1) * MILLIONTHS)
    )
    return F.when(
        count >= max(min_ticks, 2), round_half_up(slope, SLOPE_PLACES)
    ).otherwise(0.0)


def price_range(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Return the rounded high minus the rounded low."""
    return round_half_up(round_half_up(high) - round_half_up(low))


def pct_change(first_price: ColumnOrName, last_price: ColumnOrName) -> Column:
    """Return the percentage change from the first price to the last, or 0 if the first is not positive."""
    first_scaled = millionths(first_price)
    return rounded_ratio(100 * (millionths(last_price) - first_scaled), first_scaled)


def band_columns(
    mean: ColumnOrName, std: ColumnOrName, num_std: float = BAND_NUM_STD
) -> dict[str, Column]:
    """Build Bollinger Band columns at `num_std` standard deviations from the mean, for use with `withColumns`."""
    mean = as_column(mean)
    half_width = as_column(std) * num_std
    # Spark's built-in `round` leaves an already rounded mean unchanged, regardless of magnitude.
    upper = F.round(mean + half_width, DECIMAL_PLACES)
    lower = F.round(mean - half_width, DECIMAL_PLACES)
    return {
        "upper_band": upper,
        "lower_band": lower,
        "middle_band": mean,
        "band_width": round_half_up(upper - lower),
    }


def breakout(price: ColumnOrName, lower: ColumnOrName, upper: ColumnOrName) -> Column:
    """Label a price as below, within or above its bands."""
    return _label_by_range(
        price,
        as_column(lower),
        as_column(upper),
        BREAKOUT_DOWN,
        WITHIN_BANDS,
        BREAKOUT_UP,
    )


def correlation_labels(corr: ColumnOrName) -> dict[str, Column]:
    """Label the strength and direction of an unrounded correlation. Null is labelled weak and negative."""
    abs_corr = F.abs(corr)
    strength = F.when(abs_corr > STRONG_CORRELATION, STRONG).when(
        abs_corr > MODERATE_CORRELATION, MODERATE
    )
    return {
        "strength": strength.otherwise(WEAK),
        "direction": F.when(as_column(corr) > 0, POSITIVE).otherwise(NEGATIVE),
    }


def _label_by_range(
    value: ColumnOrName,
    low: Column | float,
    high: Column | float,
    below: str,
    within: str,
    above: str,
) -> Column:
    value = as_column(value)
    return F.when(value > high, above).when(value < low, below).otherwise(within)
