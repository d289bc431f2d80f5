"""Sort orders for a stock's ticks, and order-dependent aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.numeric import ColumnOrName

SortColumns = tuple[str, ...]

TICK_ORDER: SortColumns = ("ts", "seq")
ARRIVAL_ORDER: SortColumns = ("seq",)

# Offsets are not comparable across partitions, so sort by broker timestamp first.
BROKER_ORDER: SortColumns = ("broker_ts", "msg_partition", "seq")


def arrival_order(ticks: DataFrame) -> SortColumns:
    """Return the sort columns for broker arrival order, which depend on whether the topic is partitioned."""
    return BROKER_ORDER if "msg_partition" in ticks.columns else ARRIVAL_ORDER


def order_key(sort_cols: SortColumns) -> Column:
    """Build a single sort key equivalent to ordering by the given columns.

    Tick order is packed into a decimal so Spark can use hash aggregation; a struct key would force a
    sort of every input partition.
    """
    if sort_cols == TICK_ORDER:
        return F.expr(f"cast(unix_micros(ts) AS decimal(19,0)) * {2**64}BD + seq")
    return F.col(sort_cols[0]) if len(sort_cols) == 1 else F.struct(*sort_cols)


def first_by(value: ColumnOrName, sort_cols: SortColumns = TICK_ORDER) -> Column:
    """Aggregate function: return the first value in the group, ordered by `sort_cols`."""
    return F.min_by(value, order_key(sort_cols))


def last_by(value: ColumnOrName, sort_cols: SortColumns = TICK_ORDER) -> Column:
    """Aggregate function: return the last value in the group, ordered by `sort_cols`."""
    return F.max_by(value, order_key(sort_cols))
