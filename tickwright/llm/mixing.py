"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are concatenated in random order into one word stream and split into blocks. Its target
is converted to an exact block quota. A binary tree over the output shards splits the quotas at every node by
sampling without replacement, so the shards are mixed as if globally shuffled, and each derives its allocation
from the seed alone. A shard then takes its range of each source's permuted blocks and shuffles them locally.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.steps import settle
from tickwright.llm.texts import WORD_PATTERN, pack_other_columns, row_key, splitmix64
from tickwright.plans import sizing

# Targets are computed on the driver and sent to every task, so the number of sources must be bounded.
MAX_SOURCES = 100_000

# Weights by source, or a function that returns them given all sources in code point order, with null last.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Iterable[float]]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document text.

    `documents` has `row_key` and `source`, plus `size`, `source_size` and `target` in words. `pieces` has a row
    for each document span within a sampled block: `row_key`, `shard`, `position` (increasing within the
    shard), `epoch`, `first_word` and `n_words`.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a sample of `total_share` times the words in `docs` (`doc_id`, `source`, `text`), weighted by source.

    Each source contributes its target, rounded to whole words, and no word is sampled more than `max_epochs` times.
    The result depends on the rows and the seed, not on partitioning. Null is a valid source, and sources without
    a weight contribute nothing. A null text has no words. Rows are deduplicated by id and text, keeping the
    minimum `source`. More than `MAX_SOURCES` sources raises `ValueError`.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(row_key(), "source", word_count.alias("size")).groupBy(
        "row_key", "size"
    )
    doc_sizes = settle(doc_sizes.agg(F.min("source").alias("source"))).rows
    source_totals = (
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources.")
    source_totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [name for name, _ in source_totals]
    sizes = [size for _, size in source_totals]
    source_weights = (
        weights(names)
        if callable(weights)
        else (weights.get(name, 0) for name in names)
    )
    targets = compute_source_targets(
        sizes,
        [w for _, w in zip(names, source_weights)],
        Fraction(total_share) * sum(sizes),
        max_epochs,
    )

    spark = docs.sparkSession
    sources = {
        "name": pa.array(names, pa.string()),
        "source_no": np.arange(len(names)),
        "source_size": np.array(sizes, np.int64),
        "target": np.array(targets, float),
    }
    documents = doc_sizes.join(
        F.broadcast(spark.createDataFrame(pa.table(sources))), F.expr("source <=> name")
    )
    word_quotas = np.array([round(target) for target in targets], np.int64)
    tree = SplittingTree(
        sources["source_size"], word_quotas, block_words, shard_blocks, seed
    )
    sampled_blocks = spark.range(
        tree.shards,
        numPartitions=max(1, min(tree.shards, sizing.shuffle_partitions(spark))),
    )
    sampled_blocks = sampled_blocks.mapInArrow(
        tree.draw_all,
        "shard long, slot long, source_no long, epoch long, block long, words long",
    )
    spans = _pieces(
        _with_source_offsets(documents.filter("size > 0")), sampled_blocks, block_words
    )
    return MixPlan(documents.drop("name", "source_no"), spans)


def materialize_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per planned span, sorted within each shard, with the columns of `docs` and the span as `text`.

    `shard`, `position`, `epoch`, `first_word` and `n_words` are appended, replacing any columns with those names.
    """
    span_columns = [name for name in plan.pieces.columns if name != "row_key"]
    # A document has at most `max_epochs` spans per block, so the collected list is bounded by the document size.
    spans_by_doc = settle(
        plan.pieces.groupBy("row_key").agg(
            F.collect_list(F.struct(*span_columns)).alias("pieces")
        )
    ).rows
    docs_with_spans = docs.select(row_key(), "text", pack_other_columns(docs)).join(
        spans_by_doc.hint("merge"), "row_key"
    )

    def extract_spans(words: Column) -> Column:
        def attach_text(span: Column) -> Column:
            text = F.concat_ws(
                "",
                F.slice(
                    words, (span.first_word + 1).cast("int"), span.n_words.cast("int")
                ),
            )
            return span.withField("text", text)

        return F.transform("pieces", attach_text)

    # Bind the words to a lambda argument so that tokenization runs once per document rather than once per span.
    words = F.regexp_extract_all("text", F.lit(rf"{WORD_PATTERN}\s*"), 0)
    spans = docs_with_spans.select(
        "others", F.inline(F.transform(F.array(words), extract_spans)[0])
    )
    # A single window partitions the spans by shard, sorts them, and deduplicates those from duplicate input rows.
    is_first = F.lag("position", default=-1).over(
        Window.partitionBy("shard").orderBy("position")
    ) < F.col("position")
    doc_columns = [
        name if name == "text" else F.col("others")[name].alias(name)
        for name in docs.columns
        if name not in span_columns
    ]
    return (
        spans.withColumn("is_first", is_first)
        .filter("is_first")
        .select(*doc_columns, *span_columns)
    )


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate `budget` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if min(weights, default=0) < 0:
        raise ValueError("Weights must not be negative.")
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(weights)
    # Sources reach their cap in order of size-to-weight ratio, so a single pass is enough.
    for source in sorted(
        (i for i in range(len(sizes)) if weights[i]),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


class SplittingTree:
    """Assigns blocks to equal-sized shards, given each source's word count (`sizes`) and word quota (`taken`)."""

    def __init__(
        self,
        sizes: np.ndarray,
        taken: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self._sizes = sizes
        self._taken = taken
        self._block_words = block_words
        self._seed = seed
        self._epoch_blocks = -(-sizes // block_words)
        epochs, remainder = np.divmod(taken, np.maximum(sizes, 1))
        self.quotas = epochs * self._epoch_blocks + -(-remainder // block_words)
        self.shards = -(-int(self.quotas.sum()) // shard_blocks)

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's starting sample index and block count for each source."""
        total = int(self.quotas.sum())
        counts = self.quotas
        offsets = np.zeros_like(self.quotas)
        low, high = 0, self.shards
        while high - low > 1:
            middle = (low + high) // 2
            left_capacity = total * middle // self.shards - total * low // self.shards
            left_counts = sample_hypergeometric(
                np.random.default_rng([self._seed, low, high]), counts, left_capacity
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts

    def draw(self, shard: int) -> pa.RecordBatch:
        """Sample the shard's blocks, each with its `slot` in the shard and the number of leading `words` to use."""
        offsets, counts = self.share(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        sample_index = (
            np.arange(len(source)) + (offsets - np.cumsum(counts) + counts)[source]
        )
        epoch, index_in_epoch = np.divmod(sample_index, self._epoch_blocks[source])
        size = self._sizes[source]
        # A source's trailing partial block stays last in every epoch, which keeps the word quota exact.
        full_blocks = size // self._block_words
        block = index_in_epoch.copy()
        is_full = index_in_epoch < full_blocks
        keys = splitmix64((source << 32 | epoch).astype(np.uint64)) + np.uint64(
            self._seed
        )
        block[is_full] = permute_indices(
            index_in_epoch[is_full], full_blocks[is_full], keys[is_full]
        )
        remaining_words = (
            np.minimum(size, self._taken[source] - epoch * size)
            - index_in_epoch * self._block_words
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng(
                    [self._seed, shard, shard + 1]
                ).permutation(len(source)),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "words": np.minimum(remaining_words, self._block_words),
            }
        )

    def draw_all(self, shards: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            self.draw(shard) for batch in shards for shard in batch["id"].to_pylist()
        )


def sample_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count for each category.

    NumPy's sampler is limited to a billion items. This takes a Bernoulli sample, then adds or removes uniformly
    chosen items to reach the requested size. All items are treated symmetrically, so the distribution is exact.
    """
    counts = rng.binomial(category_sizes, sample_size / category_sizes.sum())
    shortfall = sample_size - int(counts.sum())
    pool = category_sizes - counts if shortfall > 0 else counts
    indices = rng.choice(int(pool.sum()), abs(shortfall), replace=False)
    return counts + np.sign(shortfall) * np.bincount(
        np.cumsum(pool).searchsorted(indices, "right"), minlength=len(pool)
    )


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of `range(size)`, without materializing the permutation.

    Uses a Feistel network over the next power of four, with cycle walking until every value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    values = indices.astype(np.uint64)
    pending = np.ones(len(indices), bool)
    while pending.any():
        left, right = values >> half_bits, values & mask
        for round_index in range(8):
            left, right = right, left ^ (
                splitmix64(
                    right + splitmix64(splitmix64(keys) + np.uint64(round_index))
                )
                & mask
            )
        values = np.where(pending, left << half_bits | right, values)
        pending = values >= sizes
    return values.astype(np.int64)


def _with_source_offsets(documents: DataFrame) -> DataFrame:
    """Add each document's `offset` in its source's word stream, using a prefix sum over hash-range buckets."""
    bucket_bits = sizing.max_slices(documents.sparkSession).bit_length()
    bucketed = documents.select(
        "row_key", "source_no", "size", F.xxhash64("row_key").alias("rank")
    )
    bucketed = bucketed.withColumn("slice", F.shiftright("rank", 64 - bucket_bits))

    def sum_preceding_sizes(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    keys = ["source_no", "slice"]
    bucket_offsets = bucketed.groupBy(*keys).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_offsets.select(
        *keys, sum_preceding_sizes(["source_no"], ["slice"]).alias("base")
    )
    return bucketed.join(bucket_offsets, keys).withColumn(
        "offset", F.col("base") + sum_preceding_sizes(keys, ["rank", "row_key"])
    )


def _pieces(
    documents: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    blocks = F.expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    # Force a sort-merge join: Spark estimates `sampled_blocks` from the small shard list and would broadcast it.
    doc_blocks = documents.withColumn("block", F.explode(blocks)).join(
        sampled_blocks.hint("merge"), ["source_no", "block"]
    )
    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    stop = F.least(doc_end, block_start + F.col("words"))
    return doc_blocks.filter(start < stop).select(
        "row_key",
        "shard",
        (F.col("slot") * block_words + start - block_start).alias("position"),
        "epoch",
        (start - doc_start).alias("first_word"),
        (stop - start).alias("n_words"),
    )
