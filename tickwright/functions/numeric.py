"""Decimal-aware rounding for prices stored as doubles.

Published metrics have four decimal places, with ties rounded away from zero. Price averages often fall
exactly on a tie, so floating-point error must not affect the result: prices are scaled to integer
millionths, which doubles can sum exactly and in any order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DECIMAL_PLACES = 4
MILLIONTHS = 1e6

# As a double, an exact decimal tie can be a few ULPs too small. This factor pushes it past the midpoint.
_HALF_UP_FACTOR = 1 + 2**-49

# Below this many units of the last decimal place, the adjustment is less than 0.01 units.
_MAX_ADJUSTED_UNITS = 1e12


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities. Uses a range check to allow predicate pushdown."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def round_half_up(value: ColumnOrName, places: int = DECIMAL_PLACES) -> Column:
    """Round to `places` decimals with ties away from zero. Preserves nulls and normalises negative zero.

    Matches Spark's `round` to 14 significant digits but is much cheaper, because `round` converts every
    value to a string and then a `BigDecimal`. Values too large for that precision, and prices that are
    stored or sent, use the built-in `round`.
    """
    value, scale = as_column(value), 10.0**places
    rounded = F.rint(value * (scale * _HALF_UP_FACTOR)) / scale + 0.0
    return F.when(F.abs(value) < _MAX_ADJUSTED_UNITS / scale, rounded).otherwise(
        F.round(value, places)
    )


def safe_round(value: ColumnOrName, places: int = DECIMAL_PLACES) -> Column:
    """Round like `round_half_up`, but return 0 for null or NaN."""
    zero = F.lit(0.0)
    return F.coalesce(round_half_up(F.nanvl(value, zero), places), zero)


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the rounded quotient, or 0 if the denominator is not positive."""
    denominator = as_column(denominator)
    return F.when(
        denominator > 0, round_half_up(as_column(numerator) / denominator)
    ).otherwise(0.0)


def millionths(price: ColumnOrName) -> Column:
    """Scale a price by one million. Up to six decimals gives an exact integer; more are never truncated."""
    price = as_column(price)
    scaled = price * MILLIONTHS
    nearest_int = F.rint(scaled)
    return F.when(nearest_int / MILLIONTHS == price, nearest_int).otherwise(scaled)
