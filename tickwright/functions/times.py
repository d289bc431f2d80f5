"""Time arithmetic in integer epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions.numeric import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# The CSV history stores epoch seconds to four decimal places.
HISTORY_STEP_MICROS = 100


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert fractional epoch seconds to a timestamp, rounded to the nearest microsecond."""
    seconds = as_column(seconds)
    int_part = F.floor(seconds)
    return F.timestamp_micros(
        int_part * MICROS_PER_SECOND
        + F.floor((seconds - int_part) * MICROS_PER_SECOND + 0.5)
    )


def to_epoch_seconds(ts: ColumnOrName) -> Column:
    """Convert a timestamp to exact decimal epoch seconds."""
    return F.unix_micros(ts).cast("decimal(19,0)") * F.expr("0.000001BD")


def ts_us(ts: ColumnOrName = "ts", alias: str = "ts_us") -> Column:
    """Convert a timestamp to epoch microseconds, aliased for output."""
    return F.unix_micros(ts).alias(alias)


def history_time(ts: ColumnOrName) -> Column:
    """Round a timestamp half up to the precision of the CSV history."""
    shifted = F.unix_micros(ts) + HISTORY_STEP_MICROS // 2
    return F.timestamp_micros(shifted - F.pmod(shifted, HISTORY_STEP_MICROS))


def time_bucket(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the bucket index: epoch seconds divided by `bucket_seconds`, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(ts), F.lit(bucket_seconds * MICROS_PER_SECOND)
    )


def period(ts: ColumnOrName, period_seconds: int) -> Column:
    """Return epoch seconds floor-divided by `period_seconds`. Differs from `time_bucket` only before 1970."""
    micros = F.unix_micros(ts)
    period_micros = F.lit(period_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def trade_date(ts: ColumnOrName = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period(ts, DAY).cast("int"))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from start to end, rounded half up, or 0 if negative or either timestamp is null."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.greatest(
        F.call_function(
            "div", micros + MICROS_PER_SECOND // 2, F.lit(MICROS_PER_SECOND)
        ),
        F.lit(0),
    )
