"""Approximate nearest neighbour search for each stock's most correlated peers, avoiding an all-pairs comparison."""

from collections.abc import Iterator
from math import ceil, log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.numeric import round_half_up
from tickwright.functions.times import HOUR
from tickwright.operators import kernels
from tickwright.operators.buckets import period_prices
from tickwright.operators.correlation import MIN_RANGE
from tickwright.plans import measures, sizing
from tickwright.plans.joins import lookup_join
from tickwright.plans.ranking import dense_index_values, top_k
from tickwright.plans.scratch import materialize
from tickwright.plans.series import Series

PEERS = 5
BLOCK_STOCKS = 512

# Minimum block count even for a small market, provided each block can hold a stock and all its peers.
MIN_BLOCKS = 4

# Hash tables to use for each doubling of the number of blocks.
TABLES_PER_DOUBLING = 8


def correlated_peers(
    ticks: DataFrame,
    k: int = PEERS,
    block_stocks: int = BLOCK_STOCKS,
    num_tables: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Find up to `k` peers per stock by hourly price correlation, using locality-sensitive hashing (LSH).

    A stock is eligible if it has ticks in at least half of the market's active hours and its price
    varies. For each hash table, stocks are sorted by LSH signature, split into blocks of at most
    `block_stocks`, and compared only within a block. Block size stays bounded even if a third of the
    market is highly correlated. Peer selection is approximate, and increasing `num_tables` improves
    recall. The reported correlations are always exact.
    """
    series, stock_count, num_slots = _hourly_series(ticks)
    num_blocks = max(
        ceil(stock_count / block_stocks), min(MIN_BLOCKS, stock_count // (k + 1)), 1
    )
    num_tables = num_tables or max(TABLES_PER_DOUBLING * ceil(log2(num_blocks)), 1)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            kernels.compute_lsh_signatures(batch, num_slots, num_tables, seed)
            for batch in batches
        )

    def find_nearest_peers(block: pa.Table) -> pa.Table:
        return kernels.nearest_in_block(block, k)

    hashed = materialize(
        series.mapInArrow(
            compute_signatures,
            "stock string, vector array<double>, signatures array<long>",
        )
    )
    entries = hashed.select(
        "stock", F.posexplode("signatures").alias("table_no", "signature")
    )
    indexed = Series.of(entries, keys=["table_no"], order=("signature", "stock")).scan(
        before={"position": measures.count()}
    )
    candidates = (
        indexed.rows.selectExpr(
            "stock",
            "table_no",
            f"position * {num_blocks} div {max(stock_count, 1)} AS block",
        )
        .join(hashed.select("stock", "vector"), "stock")
        .repartition(
            min(num_blocks * num_tables, sizing.shuffle_partitions(ticks.sparkSession)),
            "table_no",
            "block",
        )
        .groupBy("table_no", "block")
        .applyInArrow(find_nearest_peers, "stock string, peer string, r double")
        .groupBy("stock", "peer")
        .agg(round_half_up(F.max("r")).alias("correlation"))
    )
    ranked = top_k(
        candidates, ["stock"], [F.desc("correlation"), "peer"], k, rank="peer_rank"
    )
    return ranked.select("stock", "peer", "peer_rank", "correlation")


def _hourly_series(ticks: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the `slots` and `prices` of eligible stocks, the stock count and the length of the hourly grid."""
    hourly = materialize(period_prices(ticks, HOUR))
    grid = dense_index_values(hourly, "time_bucket", "slot")
    num_slots = grid.count()
    series = materialize(
        lookup_join(hourly, grid, ["time_bucket"])
        .groupBy("stock")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "avg_price"))).alias("hours"))
        .selectExpr("stock", "hours.slot AS slots", "hours.avg_price AS prices")
        .filter(
            f"2 * size(slots) >= {num_slots} AND array_max(prices) - array_min(prices) >= {MIN_RANGE}"
        )
    )
    return series, series.count(), num_slots
