"""Downsampling and point-in-time statistics for single-stock charts.

Requests are unioned with ticks in time order and resolved from running aggregates. This avoids a range
join, which would pair every request for a high-volume stock with every one of its ticks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions import moments
from tickwright.functions.numeric import MILLIONTHS, millionths
from tickwright.functions.times import MICROS_PER_SECOND, MINUTE, period
from tickwright.operators.ticks import with_tick_index
from tickwright.plans import measures
from tickwright.plans.scratch import materialize
from tickwright.plans.series import Series

CHART_SLICES = 100
REQUEST_SPAN_SECONDS = 5 * MINUTE


def downsample(ticks: DataFrame, slices: int = CHART_SLICES) -> DataFrame:
    """Split each stock's ticks into equal-count slices and keep the first, last, lowest and highest of each.

    This preserves the shape of the full line chart (M4, Jugel et al. 2014).
    """
    sort_keys = (
        "tick_index",
        "-tick_index",
        "struct(price, tick_index)",
        "struct(-price, tick_index)",
    )
    m4_points = F.array(
        *(
            F.expr(f"min_by(struct(seq, ts, price), {sort_key})")
            for sort_key in sort_keys
        )
    )
    return (
        with_tick_index(ticks, size="size")
        .groupBy(
            "stock", F.expr(f"int({slices} * tick_index div size)").alias("slice_no")
        )
        .agg(F.array_distinct(m4_points).alias("kept"))
        .select("stock", "slice_no", F.inline("kept"))
    )


def stats_as_of(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the stock's latest tick and running statistics as of `requested_at` for each distinct request."""
    # Requests with a null stock or timestamp match no ticks: tick symbols are never empty, and nulls sort first.
    request_events = requests.distinct().selectExpr(
        "coalesce(stock, '') AS stock",
        "requested_at AS ts",
        "true AS is_request",
        "request_id AS seq",
        "stock IS NOT NULL AS is_named",
    )
    events = ticks.withColumn("is_request", F.lit(False)).unionByName(
        request_events, allowMissingColumns=True
    )
    tick = F.expr("if(is_request, NULL, struct(ts, seq, price))")
    cumulative_stats = Series.of(events, order=("ts", "is_request", "seq")).scan(
        running={"moments": measures.price_moments(), "latest": measures.maximum(tick)}
    )
    return cumulative_stats.rows.filter("is_request").select(
        F.col("seq").alias("request_id"),
        F.expr("if(is_named, stock, NULL) AS stock"),
        F.zeroifnull("moments.n").alias("total_ticks"),
        F.col("latest.seq").alias("tick_seq"),
        F.col("latest.price").alias("current_price"),
        moments.rounded_mean("moments").alias("avg_price"),
        moments.rounded_std("moments").alias("volatility"),
    )


def trailing_window_stats(
    requests: DataFrame, ticks: DataFrame, seconds: int = REQUEST_SPAN_SECONDS
) -> DataFrame:
    """Aggregate the stock's ticks in `(requested_at - seconds, requested_at]` for each distinct request.

    Time is split into blocks of the window's length, so a window is a prefix of the request's block plus a
    suffix of the previous block. The prefix is a forward running aggregate and the suffix a backward one. Both
    run over segments pre-aggregated between window boundaries, so the raw ticks are shuffled only once.
    """
    requests = requests.distinct()
    request_events = requests.dropna().selectExpr(
        "stock", "requested_at AS ts", "request_id AS seq"
    )
    segments = materialize(_summarize_segments(request_events, ticks, seconds))
    request_events = _explode_directions(request_events, seconds).withColumn(
        "block", F.expr("if(direction > 0, block, block - 1)")
    )
    segment_events = (
        _explode_directions(segments, seconds)
        .filter("if(direction > 0, in_head, in_tail)")
        .drop("in_head", "in_tail")
    )

    # On timestamp ties, requests sort after ticks in the forward scan and before them in the backward scan,
    # making the window end-inclusive and start-exclusive.
    events = segment_events.withColumn("tie", F.lit(0)).unionByName(
        request_events.withColumn("tie", F.col("direction")), allowMissingColumns=True
    )
    partial_stats = Series.of(
        events, keys=["stock", "block", "direction"], order=("progress", "tie", "seq")
    ).scan(
        running={
            "ticks": measures.total("count"),
            "total": measures.total("sum"),
            "low": measures.minimum("min"),
            "high": measures.maximum("max"),
            "earliest": measures.minimum(
                F.expr("if(tie = 0, struct(ts, first AS price), NULL)")
            ),
            "latest": measures.maximum(
                F.expr("if(tie = 0, struct(ts, last AS price), NULL)")
            ),
        }
    )
    default_rows = requests.selectExpr("request_id AS seq", "stock", "0L AS ticks")
    return (
        partial_stats.rows.filter("tie != 0")
        .unionByName(default_rows, allowMissingColumns=True)
        .groupBy(F.col("seq").alias("request_id"), "stock")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.min("earliest")["price"].alias("first_price"),
            F.max("latest")["price"].alias("last_price"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            F.try_divide(F.sum("total"), F.sum("ticks") * MILLIONTHS).alias(
                "avg_price"
            ),
        )
    )


def _summarize_segments(
    request_events: DataFrame, ticks: DataFrame, seconds: int
) -> DataFrame:
    """Aggregate ticks into segments split at block and window boundaries, each with its first tick's `ts`.

    A segment is entirely inside or outside any given window. `in_head` and `in_tail` flag segments in a block
    prefix or suffix covered by a window. Segments outside every window are dropped, leaving at most four per
    request regardless of tick volume.
    """
    boundaries = request_events.withColumn(
        "is_start", F.expr("explode(array(true, false))")
    )
    boundaries = boundaries.withColumn(
        "ts",
        F.expr(
            f"timestamp_micros(unix_micros(ts) - if(is_start, {seconds * MICROS_PER_SECOND}, 0))"
        ),
    )
    events = ticks.select("stock", "ts", "seq", "price").unionByName(
        boundaries, allowMissingColumns=True
    )
    # Ticks have a null `is_start`, so they sort before window boundaries with the same timestamp.
    series = Series.of(
        events.withColumn("block", period("ts", seconds)),
        ["stock", "block"],
        ("ts", "is_start", "seq"),
    )
    start_count = measures.count(F.col("is_start"))
    end_count = measures.count(~F.col("is_start"))
    return (
        series.scan(
            running={"started": start_count, "ended": end_count},
            overall={"ending": end_count},
        )
        .rows.withColumns(
            {"in_head": F.expr("ended < ending"), "in_tail": F.expr("started > 0")}
        )
        .filter("is_start IS NULL AND (in_head OR in_tail)")
        .groupBy("stock", "block", "started", "ended", "in_head", "in_tail")
        .agg(
            F.min("ts").alias("ts"),
            F.count("*").alias("count"),
            F.sum(millionths("price")).alias("sum"),
            F.min("price").alias("min"),
            F.max("price").alias("max"),
            F.expr("min(struct(ts, seq, price)).price AS first"),
            F.expr("max(struct(ts, seq, price)).price AS last"),
        )
        .drop("block", "started", "ended")
    )


def _explode_directions(df: DataFrame, seconds: int) -> DataFrame:
    """Emit each row once per scan `direction`, with its `block` and its signed offset in it (`progress`)."""
    return df.withColumn("direction", F.expr("explode(array(1, -1))")).withColumns(
        {
            "block": period("ts", seconds),
            "progress": F.expr(
                f"direction * pmod(unix_micros(ts), {seconds * MICROS_PER_SECOND})"
            ),
        }
    )
