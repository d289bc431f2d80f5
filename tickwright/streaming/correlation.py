"""Streaming price correlations for pairs of stocks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.functions.numeric import round_half_up
from tickwright.functions.times import HOUR, period
from tickwright.operators.buckets import BUCKET_SECONDS
from tickwright.operators.correlation import MIN_BUCKETS, MIN_RANGE
from tickwright.operators.pairs import PAIR_KEYS, align_pairs
from tickwright.operators.ticks import symbols
from tickwright.plans.scratch import materialize
from tickwright.sources.stores import UpsertTable
from tickwright.streaming.base import StreamJob
from tickwright.streaming.windows import BucketPrices

# Aggregates of the aligned prices `x` and `y`, stored per pair and block of buckets.
_BLOCK_MOMENT_EXPRS = {
    "mean_x": "avg(x)",
    "mean_y": "avg(y)",
    "sxx": "regr_sxx(y, x)",
    "syy": "regr_syy(y, x)",
    "sxy": "regr_sxy(y, x)",
    "low_x": "min(x)",
    "high_x": "max(x)",
    "low_y": "min(y)",
    "high_y": "max(y)",
}


class PairCorrelationJob(StreamJob):
    """Publishes bucket price correlations for a fixed set of stock pairs after every batch.

    A late tick changes a bucket's price, and a running sum cannot retract the old value. Each pair's moments are
    therefore stored per `block` (one hour of buckets). A batch recomputes only the affected blocks and
    re-aggregates only the affected pairs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pairs: DataFrame,
        seconds: int = BUCKET_SECONDS,
    ):
        super().__init__(spark, folder)
        self._pairs = materialize(pairs)
        self._buckets = BucketPrices(spark, f"{folder}/pair_state", seconds)
        key_ddl = "stock_a string, stock_b string"
        schema = f"{key_ddl}, block bigint, n bigint, " + ", ".join(
            f"{name} double" for name in _BLOCK_MOMENT_EXPRS
        )
        day_partition = F.expr("block div 24")
        self._blocks = UpsertTable(
            spark,
            f"{folder}/pair_state/blocks",
            schema,
            [*PAIR_KEYS, "block"],
            day_partition,
        )
        self._result = UpsertTable(
            spark,
            f"{folder}/pairs",
            f"{key_ddl}, rows_used bigint, correlation double",
            PAIR_KEYS,
        )

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        if self._result.has(tag):
            return False
        bucket_table = self._buckets.table
        batch_windows = materialize(self._buckets.windows(batch))
        bucket_table.add(batch_windows, tag)
        pair_stocks = self._pairs.withColumn("stock", F.explode(F.array(*PAIR_KEYS)))
        affected_pairs = materialize(
            pair_stocks.join(symbols(batch_windows), "stock", "left_semi")
            .select(*PAIR_KEYS)
            .distinct()
        )
        prices = self._buckets.as_buckets(
            bucket_table.read(bucket_table.touched_by(batch_windows))
        )
        self._blocks.add(
            _compute_block_moments(
                align_pairs(affected_pairs, prices, "avg_price"), self._buckets.seconds
            ),
            tag,
        )
        return self._result.add(
            _compute_pooled_correlation(self._blocks.read(matching=affected_pairs)), tag
        )

    def read(self) -> DataFrame:
        return self._result.read()


def _compute_block_moments(aligned_prices: DataFrame, bucket_seconds: int) -> DataFrame:
    block = period(F.timestamp_seconds(F.col("time_bucket") * bucket_seconds), HOUR)
    return aligned_prices.groupBy(*PAIR_KEYS, block.alias("block")).agg(
        F.count("*").alias("n"),
        *(F.expr(f"{expr} AS {name}") for name, expr in _BLOCK_MOMENT_EXPRS.items()),
    )


def _compute_pooled_correlation(blocks: DataFrame) -> DataFrame:
    """Compute each pair's correlation from its within-block and between-block sums of squares and cross products."""
    pair_window = Window.partitionBy(*PAIR_KEYS)
    mean_deviations = {
        f"d{axis}": F.col(f"mean_{axis}")
        - F.expr(f"sum(n * mean_{axis})").over(pair_window)
        / F.sum("n").over(pair_window)
        for axis in "xy"
    }
    both_prices_vary = f"max(high_x) - min(low_x) >= {MIN_RANGE} AND max(high_y) - min(low_y) >= {MIN_RANGE}"
    pearson_r = "try_divide(sum(sxy + n * dx * dy), sqrt(sum(sxx + n * dx * dx) * sum(syy + n * dy * dy)))"
    return (
        blocks.withColumns(mean_deviations)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("n").alias("rows_used"),
            round_half_up(F.expr(f"if({both_prices_vary}, {pearson_r}, NULL)")).alias(
                "correlation"
            ),
        )
        .filter(f"rows_used >= {MIN_BUCKETS}")
    )
