"""Perplexity-based quality filtering, using a model trained on trusted text and per-language thresholds.

The model grows with the trusted text, so it is built in passes, each covering a subset of the n-grams. Each subset is
sharded by n-gram and joined with the documents' n-grams. Two fixed-size broadcast structures keep most lookups out of
the shuffle without changing the result: the weights of the most frequent n-grams, which would be hot join keys, and a
Bloom filter of all model n-grams in the pass.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm import parcels
from tickwright.llm.hashed import KeyIndex, factorize_keys
from tickwright.llm.kneser_ney import WEIGHT_UNIT, KneserNeyModel, build_ngram_lookups
from tickwright.llm.quantiles import binned_quantiles
from tickwright.llm.steps import drop_scratch_tables, settle, small_arrow_batches
from tickwright.llm.texts import run_starts, splitmix64
from tickwright.llm.trigrams import split_batches_for_pass, text_column
from tickwright.plans import sizing
from tickwright.plans.joins import lookup_join
from tickwright.plans.scratch import ScratchTable

MAX_BROADCAST_IDS = 2**21
MAX_RESIDENT = 2**19

# Together, the model and the lookups take roughly ten times the space of the stored corpus.
DEFAULT_PASSES = 10

# The Bloom filter has 2 ** 20 words (8 MB). Each n-gram sets one precomputed three-bit mask in a single word.
_BLOOM_BITS = 20
_BLOOM_PATTERNS = np.bitwise_or.reduce(
    1 << (splitmix64(np.arange(3 * 2**12, dtype=np.uint64)) & 63).reshape(3, -1)
)
_BLOOM_PARTS = 16

# Packed record kinds, in the order each shard reads them, and their dtypes.
_WEIGHTS, _LOOKUPS, _TOTALS = range(3)
_RECORD_DTYPES = {
    _WEIGHTS: np.dtype([("gram", "<u8"), ("weight", "<i8")]),
    _LOOKUPS: np.dtype([("gram", "<u8"), ("key", "<i8")]),
    _TOTALS: np.dtype([("key", "<i8"), ("weight", "<i8"), ("events", "<i8")]),
}

# Each pass stores two row types: all weights packed by shard, and copies of the `frequent` ones by count bucket (`class`).
_PACKED_WEIGHTS_SCHEMA = f"{parcels.PACKED_SCHEMA}, class int, frequent binary"

# Estimates used only to choose the join's shard count.
_NGRAMS_PER_TRIGRAM = 2
_STORED_BYTES_PER_LOOKUP = 5


def select_trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the `docs` whose `doc_id` is in `trusted`. Up to `MAX_BROADCAST_IDS` ids are broadcast to avoid shuffling text."""
    ids = settle(trusted.select("doc_id").distinct()).rows
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    )


def evaluate_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    keep_quantile: float = 0.9,
    passes: int = DEFAULT_PASSES,
) -> DataFrame:
    """Return the `compute_perplexities` columns plus a per-language `threshold` and a `kept` flag.

    A document is kept if its perplexity is at or below the threshold, so ties are kept together. Texts without
    words are not kept. The threshold is a quantile over all documents in the language, at most 0.1% above the
    exact value. A null language is treated as its own group.
    """
    scored = compute_perplexities(docs, model, passes).withColumn(
        "language", F.struct("lang")
    )
    log_perplexities = scored.select("language", F.log("perplexity").alias("log"))
    cutoffs = binned_quantiles(
        log_perplexities, ["language"], "log", {"cut": keep_quantile}
    )
    with_thresholds = lookup_join(
        scored,
        cutoffs.select("language", F.exp("cut").alias("threshold")),
        ["language"],
        "left",
    )
    return with_thresholds.drop("language").withColumn(
        "kept", F.expr("coalesce(perplexity <= threshold, false)")
    )


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, passes: int = DEFAULT_PASSES
) -> DataFrame:
    """Return `doc_id`, `lang` and `perplexity` for every row of `docs` (`doc_id`, `lang`, `text`).

    Perplexity is per word over the whole text, counting the end of the text as one extra token. It is null if the
    text is null or has no words. Duplicate rows are preserved. Documents are joined with the model in `passes`
    passes, each covering a subset of the n-grams. The number of passes affects disk usage but not the result.
    """
    join_key = F.xxhash64("doc_id", "text").alias("key")
    texts = parcels.coalesce_small_partitions(docs.select(join_key, text_column(docs)))
    totals = None
    with small_arrow_batches(docs.sparkSession):
        for pass_index in range(passes):
            totals = _accumulate_pass_totals(totals, texts, model, pass_index, passes)
    perplexity = F.exp(
        -model.unknown - F.col("weight") / F.col("events") * WEIGHT_UNIT
    ).alias("perplexity")
    joined = docs.select("doc_id", "lang", join_key).join(totals.rows, "key", "left")
    scored = settle(joined.select("doc_id", "lang", perplexity))
    drop_scratch_tables(totals)
    return scored.rows


def _accumulate_pass_totals(
    totals: ScratchTable | None,
    texts: DataFrame,
    model: KneserNeyModel,
    share: int,
    passes: int,
) -> ScratchTable:
    """Add the per-`key` `weight` and `events` sums from pass `share` to `totals`, and drop the previous table."""
    spark = texts.sparkSession
    shards = _shard_count(texts, model, passes)
    weights = settle(
        model.map_weights(
            partial(_pack_weights, shards=shards), _PACKED_WEIGHTS_SCHEMA, share, passes
        )
    )
    frequent_weights = _to_records(
        _WEIGHTS, *model.frequent_weights().select(["gram", "weight"]).columns
    )
    resident_weights = np.concatenate(
        [frequent_weights, _select_resident_weights(weights.rows)]
    )
    sharded_weights = weights.rows.filter("class IS NULL").select(
        "shard", "parcel", F.lit(_WEIGHTS).alias("kind")
    )
    bloom = _build_bloom_filter(sharded_weights) | _fill_bloom_filter(
        [frequent_weights]
    )
    shared = spark.sparkContext.broadcast(
        (*_index_weights_by_ngram(resident_weights), bloom)
    )

    emit_lookups = partial(
        _emit_lookups, share=share, passes=passes, shared=shared, shards=shards
    )
    lookups = texts.mapInArrow(emit_lookups, f"{parcels.PACKED_SCHEMA}, kind int")
    shuffled = parcels.deliver(
        sharded_weights.union(lookups), shards
    ).sortWithinPartitions("shard", "kind")
    sums = parcels.deliver(
        shuffled.mapInArrow(
            partial(_emit_partial_sums, shards=shards), parcels.PACKED_SCHEMA
        ),
        shards,
    )
    sums = sums.mapInArrow(_merge_partial_sums, "key long, weight long, events long")
    previous_totals = [totals] if totals else []
    by_text = reduce(
        DataFrame.union, (table.rows for table in previous_totals), sums
    ).groupBy("key")
    totals = settle(
        by_text.agg(F.sum("weight").alias("weight"), F.sum("events").alias("events"))
    )
    drop_scratch_tables(weights, *previous_totals)
    shared.destroy()
    return totals


def _shard_count(texts: DataFrame, model: KneserNeyModel, passes: int) -> int:
    """Return the shard count for one pass's weights and lookups, at least one per partition if the input size is unknown."""
    spark = texts.sparkSession
    n_ngrams = _NGRAMS_PER_TRIGRAM * model.n_trigrams
    input_bytes = sizing.source_bytes(texts)
    if input_bytes is None:
        return parcels.shard_count(spark, n_ngrams / passes)
    n_records = max(n_ngrams, input_bytes / _STORED_BYTES_PER_LOOKUP)
    return parcels.capped_shard_count(
        spark, n_records / passes, parcels.RECORDS_PER_BATCH
    )


def _pack_weights(weights: pa.Table, shards: int) -> pa.Table:
    """Pack weights into `_PACKED_WEIGHTS_SCHEMA` rows. An n-gram is frequent if it occurs at least four times."""
    records = _to_records(_WEIGHTS, weights["gram"], weights["weight"])
    counts = weights["seen"].to_numpy()
    frequent_indices = np.flatnonzero(counts >= 4)
    frequent = records.take(frequent_indices)
    buckets = (4 * np.log2(counts.take(frequent_indices))).astype(np.int32)
    bucket_ids = np.unique(buckets)
    payloads = pa.array(
        [frequent[buckets == bucket_id].tobytes() for bucket_id in bucket_ids],
        pa.binary(),
    )
    tables = pa.table(parcels.pack(records, records["gram"], shards)), pa.table(
        {"class": bucket_ids, "frequent": payloads}
    )
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _select_resident_weights(weights: DataFrame) -> np.ndarray:
    """Collect the weights of the most frequent n-grams for broadcasting, up to `MAX_RESIDENT` records."""
    n_records = F.sum(F.length("frequent")) / _RECORD_DTYPES[_WEIGHTS].itemsize
    bucket_sizes = sorted(
        weights.filter("class IS NOT NULL").groupBy("class").agg(n_records).collect(),
        reverse=True,
    )
    over_limit = [
        bucket_id
        for (bucket_id, _), total in zip(
            bucket_sizes, accumulate(n for _, n in bucket_sizes)
        )
        if total > MAX_RESIDENT
    ]
    selected = (
        weights.filter(F.col("class") > max(over_limit, default=0))
        .select("frequent")
        .toArrow()
    )
    return parcels.unpack(selected["frequent"].to_pylist(), _RECORD_DTYPES[_WEIGHTS])


def _build_bloom_filter(weights: DataFrame) -> np.ndarray:
    """Build a partial Bloom filter on each core, then merge the filters slice by slice with a bitwise OR."""

    def build_partial_filter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom = _fill_bloom_filter(
            _unpack_records(parcel, _WEIGHTS)
            for batch in batches
            for parcel in batch["parcel"]
        )
        parts = [part.tobytes() for part in np.split(bloom, _BLOOM_PARTS)]
        yield pa.record_batch(
            {"shard": np.arange(_BLOOM_PARTS, dtype=np.int32), "parcel": parts}
        )

    def merge_filter_parts(parts: pa.Table) -> pa.Table:
        bits = reduce(
            np.bitwise_or,
            (np.frombuffer(part.as_buffer(), np.uint64) for part in parts["parcel"]),
        )
        return pa.table({"shard": parts["shard"][:1], "parcel": [bits.tobytes()]})

    payloads = weights.select("parcel").coalesce(
        weights.sparkSession.sparkContext.defaultParallelism
    )
    filter_table = settle(
        payloads.mapInArrow(build_partial_filter, parcels.PACKED_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_filter_parts, parcels.PACKED_SCHEMA)
    )
    merged_parts = filter_table.rows.toArrow().sort_by("shard")
    drop_scratch_tables(filter_table)
    return parcels.unpack(merged_parts["parcel"].to_pylist(), np.uint64)


def _fill_bloom_filter(weight_batches: Iterable[np.ndarray]) -> np.ndarray:
    bloom = np.zeros(2**_BLOOM_BITS, np.uint64)
    for weights in weight_batches:
        np.bitwise_or.at(bloom, *_bloom_positions(weights["gram"].copy()))
    return bloom


def _bloom_positions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and bit mask for each n-gram."""
    masks = _BLOOM_PATTERNS[grams.view(np.int64) & (len(_BLOOM_PATTERNS) - 1)]
    return (grams >> (64 - _BLOOM_BITS)).view(np.int64), masks


def _bloom_might_contain(bloom: np.ndarray, grams: np.ndarray) -> np.ndarray:
    word_indices, masks = _bloom_positions(grams)
    return bloom.take(word_indices) & masks == masks


def _emit_lookups(
    batches: Iterable[pa.RecordBatch],
    share: int,
    passes: int,
    shared: Broadcast,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    *resident, bloom = shared.value
    might_contain = partial(_bloom_might_contain, bloom)
    buffer = []
    n_buffered = 0
    for batch in split_batches_for_pass(batches, passes):
        buffer.append(
            _lookup_resident_weights(
                batch["key"].to_numpy(),
                *build_ngram_lookups(batch["text"], share, passes, might_contain),
                *resident,
            )
        )
        n_buffered += sum(map(len, buffer[-1]))
        if n_buffered >= parcels.RECORDS_PER_BATCH:
            yield from _pack_lookups(buffer, shards)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _pack_lookups(buffer, shards)


def _pack_lookups(
    buffer: list[tuple[np.ndarray, np.ndarray]], shards: int
) -> Iterator[pa.RecordBatch]:
    totals, remote_lookups = map(parcels.joined, zip(*buffer))
    yield _pack_records(_TOTALS, totals, totals["key"].view(np.uint64), shards)
    yield _pack_records(_LOOKUPS, remote_lookups, remote_lookups["gram"], shards)


def _lookup_resident_weights(
    keys: np.ndarray,
    grams: np.ndarray,
    text_indices: np.ndarray,
    events: np.ndarray,
    resident_index: KeyIndex,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sum of broadcast weights, and lookups for the unmatched n-grams, ordered by text."""
    positions = resident_index.places(grams)
    local_sums = np.zeros(len(keys), np.int64)
    np.add.at(local_sums, text_indices, weights.take(positions))
    unmatched = np.flatnonzero(positions < 0)
    unmatched = unmatched.take(np.argsort(text_indices.take(unmatched), kind="stable"))
    return _to_records(_TOTALS, keys, local_sums, events)[events > 0], _to_records(
        _LOOKUPS, grams[unmatched], keys[text_indices[unmatched]]
    )


def _emit_partial_sums(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack partial sums by text key. A text has one per shard it queried, so there are nearly as many as lookups."""
    for sums in parcels.rebatch_arrays(_join_shards(batches)):
        yield parcels.pack(sums, sums["key"].view(np.uint64), shards)


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sums in parcels.rebatch_arrays(
        parcels.unpack(batch["parcel"].to_pylist(), _RECORD_DTYPES[_TOTALS])
        for batch in batches
    ):
        unique_indices, group_ids = factorize_keys(sums["key"].view(np.uint64))
        totals = {
            name: np.zeros(len(unique_indices), np.int64)
            for name in ("weight", "events")
        }
        for name, total in totals.items():
            np.add.at(total, group_ids, sums[name].copy())
        yield pa.record_batch({"key": sums["key"][unique_indices], **totals})


def _join_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Sum each text's n-gram weights, keeping one model shard in memory at a time and streaming the lookups."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, shard_rows in groupby(rows, key=lambda row: row[0].as_py()):
        ngram_index, weights = _index_weights_by_ngram(
            np.empty(0, _RECORD_DTYPES[_WEIGHTS])
        )
        for kind, kind_rows in groupby(shard_rows, key=lambda row: row[2].as_py()):
            arrays = (_unpack_records(parcel, kind) for _, parcel, _ in kind_rows)
            if kind == _WEIGHTS:
                ngram_index, weights = _index_weights_by_ngram(
                    parcels.joined(list(arrays))
                )
                continue
            for records in parcels.rebatch_arrays(arrays):
                if kind == _LOOKUPS:
                    starts = run_starts(records["key"])
                    sums = np.add.reduceat(
                        weights.take(ngram_index.places(records["gram"])), starts
                    )
                    records = _to_records(
                        _TOTALS, records["key"][starts], sums, np.zeros_like(sums)
                    )
                yield records


def _index_weights_by_ngram(weights: np.ndarray) -> tuple[KeyIndex, np.ndarray]:
    """Return an n-gram index and its weights, with a trailing 0 as the default for unknown n-grams."""
    return KeyIndex(weights["gram"]), np.append(weights["weight"], 0)


def _unpack_records(parcel: pa.BinaryScalar, kind: int) -> np.ndarray:
    return np.frombuffer(parcel.as_buffer(), _RECORD_DTYPES[kind])


def _to_records(kind: int, *columns: np.ndarray | pa.Array) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, _RECORD_DTYPES[kind]))


def _pack_records(
    kind: int, records: np.ndarray, keys: np.ndarray, shards: int
) -> pa.RecordBatch:
    packed = parcels.pack(records, keys, shards)
    return packed.append_column("kind", np.full(packed.num_rows, kind, np.int32))
