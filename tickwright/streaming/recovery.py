"""A live job that tracks processed offsets so that messages missed during an outage can be replayed.

Offset ranges follow `OFFSET_RANGES_SCHEMA` and are inclusive at both ends.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.functions import moments
from tickwright.functions.order import BROKER_ORDER
from tickwright.operators.live import with_signals
from tickwright.operators.summaries import finalize_stats, summarize
from tickwright.plans.joins import lookup_join
from tickwright.plans.scratch import cached, materialize, scratch_scope
from tickwright.sources.messages import (
    select_valid_ticks,
    parse_messages,
    with_partition,
)
from tickwright.sources.results import read_latest_json, write_snapshot
from tickwright.sources.stores import (
    AppendTable,
    UpsertTable,
    MergingTable,
    VersionedStore,
)
from tickwright.streaming.base import StreamJob
from tickwright.streaming.live import MAX_RETAINED_SNAPSHOTS, ArchiveJob

OFFSET_RANGES_SCHEMA = "msg_partition int, first_offset bigint, last_offset bigint"

# Each range is indexed by the blocks of this many offsets that it overlaps, turning a range join into an equi-join.
OFFSETS_PER_BLOCK = 2**14

_STATE_SCHEMA = f"""
    stock string, moments {moments.SCHEMA}, low double, high double,
    last struct<broker_ts: timestamp, msg_partition: int, seq: bigint, price: double>
"""


class RecoverableLiveJob(StreamJob):
    """Maintains the CSV history and the JSON snapshot of a topic, processing each offset at most once.

    A stock's current price comes from its last message in broker order, whether live or replayed. The snapshot
    identifies that message by `last_partition` and `last_offset`. Replay only after the stream has stopped cleanly.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.archive = ArchiveJob(spark, folder)
        self.missed = AppendTable(
            spark, f"{folder}/missed_ranges", OFFSET_RANGES_SCHEMA
        )
        hash_partition = F.pmod(F.xxhash64("stock"), F.lit(UpsertTable.HASH_PARTITIONS))
        self._state = MergingTable(
            spark, f"{folder}/live_state", _STATE_SCHEMA, hash_partition, _merge_states
        )
        self._seen = MergingTable(
            spark, f"{folder}/seen_ranges", OFFSET_RANGES_SCHEMA, F.lit(0), uncovered
        )
        self._snapshots = VersionedStore(
            spark, f"{folder}/snapshot", keep=MAX_RETAINED_SNAPSHOTS
        )

    def write_batch(self, batch: DataFrame, tag: str) -> bool:
        if self._seen.has(tag):
            return False
        with cached(with_partition(batch)) as messages:
            offsets = messages.selectExpr(
                "msg_partition",
                "msg_offset AS first_offset",
                "msg_offset AS last_offset",
            )
            self._take(
                messages, materialize(uncovered(offsets, self._seen.read())), tag
            )
        return True

    def recover(self, retained_messages: DataFrame) -> None:
        """Record the unprocessed offset ranges of the retained messages and replay them."""
        bounds = with_partition(retained_messages).groupBy("msg_partition")
        bounds = bounds.agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        self.missed.append(
            uncovered(bounds, self._seen.read().union(self.missed.read()))
        )
        self.replay(retained_messages, self.missed.read())

    def replay(self, retained_messages: DataFrame, ranges: DataFrame) -> None:
        """Process the retained messages within the offset ranges, skipping any already processed.

        To complete an interrupted replay, rerun it before the job processes anything else.
        """
        with scratch_scope():
            unseen_ranges = materialize(uncovered(ranges, self._seen.read()))
            (digest,) = unseen_ranges.agg(
                F.hex(F.bit_xor(F.xxhash64(*unseen_ranges.columns)))
            ).first()
            if digest:
                self._take(
                    with_partition(retained_messages), unseen_ranges, f"replay-{digest}"
                )

    def read(self) -> DataFrame:
        schema = f"{schemas.SNAPSHOT}, last_partition int, last_offset bigint"
        return read_latest_json(self.spark, self._snapshots.folder.path, schema)

    def deliveries(self) -> DataFrame:
        """Return each stock's live and replayed tick counts in the history, with its last message in the snapshot."""
        ticks = with_in_range_flag(self.archive.read(), "seq", self.missed.read())
        counts = ticks.groupBy("stock").agg(
            F.count_if(~F.col("in_range")).alias("live_ticks"),
            F.count_if("in_range").alias("replayed_ticks"),
        )
        return counts.join(
            self.read().select(
                "stock", "last_partition", "last_offset", "current_price"
            ),
            "stock",
        )

    def _take(self, messages: DataFrame, unseen_ranges: DataFrame, tag: str) -> None:
        parsed = materialize(
            parse_messages(
                with_in_range_flag(messages, "msg_offset", unseen_ranges)
                .filter("in_range")
                .drop("in_range")
            )
        )
        self.archive.write_batch(parsed, tag)
        last_tick = F.max(F.struct(*BROKER_ORDER, "price")).alias("last")
        self._state.add(summarize(select_valid_ticks(parsed), extra=[last_tick]), tag)
        last_tick_exprs = (
            "last.price AS last_price",
            "last.msg_partition AS last_partition",
            "last.seq AS last_offset",
        )
        state = self._state.read().selectExpr("* EXCEPT (last)", *last_tick_exprs)
        write_snapshot(with_signals(finalize_stats(state)), self._snapshots, tag)
        # The ranges are committed last, so until then a retry processes the same messages under the same tag.
        self._seen.add(unseen_ranges, tag)


def uncovered(wanted: DataFrame, covered: DataFrame | None = None) -> DataFrame:
    """Subtract the `covered` offset ranges from the `wanted` ones and return maximal contiguous ranges.

    The shared boundaries of adjacent ranges cancel out during aggregation, so each partition's window has only
    a few rows per gap, even if every message is passed as a separate range.
    """

    def to_boundary_deltas(
        ranges: DataFrame, wanted_delta: int, covered_delta: int
    ) -> DataFrame:
        stack_expr = f"stack(2, first_offset, {wanted_delta}, {covered_delta}, last_offset + 1, -{wanted_delta}, -{covered_delta})"
        return ranges.selectExpr(
            "msg_partition", f"{stack_expr} AS (edge, wants, covers)"
        )

    deltas = (
        to_boundary_deltas(wanted, 1, 0)
        if covered is None
        else to_boundary_deltas(wanted, 1, 0).union(to_boundary_deltas(covered, 0, 1))
    )
    deltas = deltas.groupBy("msg_partition", "edge").agg(
        F.sum("wants").alias("wants"), F.sum("covers").alias("covers")
    )
    offset_window = Window.partitionBy("msg_partition").orderBy("edge")
    is_uncovered = (F.sum("wants").over(offset_window) > 0) & (
        F.sum("covers").over(offset_window) == 0
    )
    return (
        deltas.filter("wants != 0 OR covers != 0")
        .withColumn("open", is_uncovered)
        .withColumn(
            "turns", F.col("open") != F.lag("open", default=False).over(offset_window)
        )
        .filter("turns")
        .withColumn("last_offset", F.lead("edge").over(offset_window) - 1)
        .filter("open")
        .selectExpr("msg_partition", "edge AS first_offset", "last_offset")
    )


def with_in_range_flag(df: DataFrame, offset_col: str, ranges: DataFrame) -> DataFrame:
    """Add an `in_range` column that is true if `offset_col` falls in one of the ranges for the row's partition."""

    def block_index(col_name: str) -> Column:
        return F.expr(f"{col_name} div {OFFSETS_PER_BLOCK}")

    exploded = ranges.withColumn(
        "block",
        F.explode(F.sequence(block_index("first_offset"), block_index("last_offset"))),
    )
    ranges_by_block = exploded.groupBy("msg_partition", "block").agg(
        F.collect_list(F.struct("first_offset", "last_offset")).alias("ranges")
    )
    joined = lookup_join(
        df.withColumn("block", block_index(offset_col)),
        ranges_by_block,
        ["msg_partition", "block"],
        "left",
    )
    in_range = F.exists(
        "ranges", lambda r: F.col(offset_col).between(r.first_offset, r.last_offset)
    )
    return joined.select(
        *df.columns, F.coalesce(in_range, F.lit(False)).alias("in_range")
    )


def _merge_states(parts: DataFrame) -> DataFrame:
    return parts.groupBy("stock").agg(
        moments.aggregate_moments("moments").alias("moments"),
        F.min("low").alias("low"),
        *(F.max(name).alias(name) for name in ("high", "last")),
    )
