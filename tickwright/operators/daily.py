"""Mergeable summaries per stock and UTC date, for computing cumulative statistics without rereading ticks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions import moments
from tickwright.functions.numeric import round_half_up, safe_round
from tickwright.functions.times import trade_date
from tickwright.operators.descriptive import PERCENTILES
from tickwright.operators.sketches import QUANTILE_SKETCH_SIZE
from tickwright.operators.summaries import summarize
from tickwright.operators.ticks import RECENT_TICKS
from tickwright.plans import measures
from tickwright.plans.series import Series

SCHEMA = f"stock string, line {moments.LINE_SCHEMA}, low double, high double, last_price double, trade_date date"

_DAY_KEYS = ("stock", "trade_date")


def date_window() -> WindowSpec:
    """Return a per-stock window ordered by date. Its size is bounded by the date range, not by tick volume."""
    return Window.partitionBy("stock").orderBy("trade_date")


def cumulative_date_window() -> WindowSpec:
    """Return a per-stock window over all dates up to and including the current row."""
    return date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def daily_summaries(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ticks by stock and trade date into the `SCHEMA` columns plus any `extra_aggs`."""
    count = measures.count()
    series = Series.of(ticks.withColumn("trade_date", trade_date()), _DAY_KEYS)
    indexed_ticks = series.scan(
        before={"tick_index": count}, overall={"size": count}
    ).rows
    regression_moments = moments.of("price", position="tick_index").alias("line")
    return summarize(
        indexed_ticks, _DAY_KEYS, ("tick_index",), [regression_moments, *extra_aggs]
    ).drop("moments")


def cumulative_daily_summaries(daily_stats: DataFrame) -> DataFrame:
    """Merge daily summaries, including the `line` moments, into cumulative summaries per stock and date."""
    cumulative_stats = daily_stats.withColumns(
        {
            "line": moments.cumulative_moments("line", date_window(), line=True),
            "low": F.min("low").over(cumulative_date_window()),
            "high": F.max("high").over(cumulative_date_window()),
        }
    )
    return cumulative_stats.withColumn("moments", F.col("line"))


def report_aggregates() -> list[Column]:
    """Return the extra `daily_summaries` aggregates that `cumulative_report_stats` needs, all bounded in size."""
    count = F.count("*")
    m2 = F.regr_sxx("price", "price")
    recent_tick = F.expr(
        f"if(tick_index >= size - {RECENT_TICKS}, struct(tick_index, price), NULL)"
    )
    return [
        moments.zero_if_constant(F.skewness("price") * m2 * F.sqrt(m2 / count)).alias(
            "m3"
        ),
        moments.zero_if_constant((F.kurtosis("price") + 3) * m2 * m2 / count).alias(
            "m4"
        ),
        F.kll_sketch_agg_double("price", QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.sort_array(F.collect_list(recent_tick)).alias("recent"),
    ]


def cumulative_report_stats(daily_stats: DataFrame) -> DataFrame:
    """Extend `cumulative_daily_summaries` with `recent` ticks, skewness, kurtosis and percentiles as of each date."""
    # Center power sums on the stock's first daily mean, which is close enough to its prices to preserve precision.
    centered = daily_stats.withColumn(
        "d",
        moments.mean("line")
        - F.first(moments.mean("line")).over(cumulative_date_window()),
    )
    power_sums = {
        "e1": "line.n * d",
        "e2": "line.m2 + line.n * pow(d, 2)",
        "e3": "m3 + 3 * line.m2 * d + line.n * pow(d, 3)",
        "e4": "m4 + 4 * m3 * d + 6 * line.m2 * pow(d, 2) + line.n * pow(d, 4)",
    }
    count = F.sum("line.n").over(cumulative_date_window())
    cumulative_stats = centered.withColumns(
        {
            **{
                name: F.sum(F.expr(expr)).over(cumulative_date_window()) / count
                for name, expr in power_sums.items()
            },
            "recent": F.flatten(
                F.collect_list("recent").over(
                    date_window().rowsBetween(1 - RECENT_TICKS, 0)
                )
            ),
            "sketch": F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).over(
                cumulative_date_window()
            ),
        }
    )
    shape_exprs = {
        "skewness": "try_divide(e3 - 3 * e1 * e2 + 2 * pow(e1, 3), pow(e2 - e1 * e1, 1.5))",
        "kurtosis": "try_divide(e4 - 4 * e1 * e3 + 6 * e1 * e1 * e2 - 3 * pow(e1, 4), pow(e2 - e1 * e1, 2)) - 3",
    }
    percentiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(PERCENTILES.values()))
    )
    return cumulative_daily_summaries(cumulative_stats).withColumns(
        {
            **{
                name: safe_round(F.expr(f"if(low < high, {expr}, 0)"))
                for name, expr in shape_exprs.items()
            },
            **{
                name: round_half_up(F.get(percentiles, index))
                for index, name in enumerate(PERCENTILES)
            },
            "recent": F.reverse(F.slice(F.reverse("recent"), 1, RECENT_TICKS)),
        }
    )
