"""Exact substring deduplication with sharded suffix arrays.

A window is a substring of `length` bytes within one text, and it is repeated if the same substring starts anywhere
else. Repeats are adjacent in a suffix array, but a corpus-wide array does not fit on one machine, and arrays over
arbitrary shards miss cross-shard repeats. The text is therefore sharded by content:

1. A window's anchor (minimizer) is its fixed-size substring with the smallest hash. Equal windows have equal anchors.
2. Consecutive windows with the same anchor form a segment, which is dropped if its anchor occurs nowhere else.
   Periodic text produces the same anchor on every repetition, so those repetitions are merged into longer segments.
3. The remaining segments are shuffled by anchor and concatenated into shards. Identical segments are deduplicated:
   one is shuffled, marked as having duplicates, and its result is reused for the others.
4. Each shard's suffix array is built by induced sorting, and its longest common prefixes identify repeated windows.

A hot anchor, one with too many distinct segments, would overflow a shard. Its segments are reprocessed from step 1
with larger anchors, up to the size of the window itself, so no repeat is missed.

A window can also be a sequence of whole words. These follow the same steps with word-based anchors. Each shard
has relatively few such windows, so they are compared by digest.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.induced_sorting import permuted_lcp, suffix_array
from tickwright.llm.steps import drop_scratch_tables, settle
from tickwright.llm.texts import (
    CHUNK_BYTES,
    TEXT_INDEX,
    Columns,
    map_texts,
    pack_other_columns,
    row_key,
    run_starts,
    splitmix64,
    word_boundaries,
)
from tickwright.plans import sizing
from tickwright.plans.joins import lookup_join
from tickwright.plans.projections import with_fields_once
from tickwright.plans.scratch import ScratchTable

SHARD_BYTES = 2**20

# An anchor is hot if it has more distinct segments than this.
HOT_ANCHOR_THRESHOLD = 512

_HASH_MULTIPLIERS = splitmix64(np.arange(1, 34, dtype=np.uint64)) | np.uint64(1)
_POSITION_MASK = np.uint64(2**32 - 1)
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class _WindowConfig:
    """Configuration for windows of `length` units, where a unit is a byte or a word.

    Attributes:
        units: Encodes a text's units as integers (equal units get equal values) and returns them with their
            start and stop byte offsets.
        search: Takes a shard's segments, a mask of those with duplicates, and `length`. Returns the segment
            index, start and stop of each run of repeated windows.
    """

    length: int
    units: Callable[[bytes], tuple[np.ndarray, Sequence[int], Sequence[int]]]
    search: Callable[
        [list[bytes], np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]
    ]


def find_repeated_spans(
    docs: DataFrame,
    length: int = 400,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    words: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `spans` and `kept` for every row of `docs` (`doc_id`, `text`).

    `spans` holds the maximal UTF-8 byte ranges [`start`, `stop`) covered by repeated windows, and `kept` holds
    the remaining bytes. Every occurrence is removed, including the first. Occurrences may overlap or fall within
    one text, but never cross text boundaries. Null texts are treated as empty, texts shorter than `length` are
    unchanged, and duplicate rows count as repeats of each other.

    If `words` is set, a `passages` column is appended with the spans covered by repeated sequences of that many
    whole words, regardless of byte length. It is informational and does not affect `spans` or `kept`.
    """
    return _with_spans(docs.select("doc_id", "text"), length, crowd, words).select(
        "others.doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(F.col("text"), F.col("spans")).cast("binary").alias("kept"),
        *(["passages"] if words else []),
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    words: int | None = None,
) -> DataFrame:
    """Remove the spans reported by `find_repeated_spans` from each `text`, preserving all columns of `docs`.

    If `words` is set, repeated sequences of that many whole words are also removed, regardless of byte length.

    Partially covered characters are removed entirely so that texts remain valid UTF-8. Documents with no text
    remaining are dropped. Documents without spans are unchanged, including those with null or empty text.
    """
    df = _with_spans(docs, length, crowd, words)
    text = F.col("text")
    spans = F.col("spans")
    if words:
        # Sorting starts and stops independently covers the same bytes and eliminates nested spans.
        sorted_bounds = (
            F.sort_array(F.concat(spans[field], F.col("passages")[field]))
            for field in ("start", "stop")
        )
        df = with_fields_once(
            df, F.struct(F.arrays_zip(*sorted_bounds).cast(_SPANS_TYPE).alias("both"))
        )
        df = with_fields_once(
            df.drop("spans"), F.struct(_merge_spans(F.col("both")).alias("spans"))
        )
    aligned_spans = F.transform(
        spans,
        lambda span: F.struct(
            _utf8_boundary(text, span.start, -1), _utf8_boundary(text, span.stop, 1)
        ),
    )
    aligned_spans = aligned_spans.cast(_SPANS_TYPE)
    first_span = F.get(aligned_spans, 0)
    is_fully_covered = (first_span.start == 0) & (
        first_span.stop == F.octet_length(text)
    )
    remaining_text = F.when(F.size(spans) == 0, text.cast("string")).otherwise(
        _remove_spans(text, aligned_spans)
    )
    columns = [
        (remaining_text if name == "text" else F.col("others")[name]).alias(name)
        for name in docs.columns
    ]
    return df.filter(~is_fully_covered.eqNullSafe(True)).select(*columns)


def _with_spans(
    docs: DataFrame, length: int, crowd: int, words: int | None = None
) -> DataFrame:
    """Return each row's binary `text`, `spans`, `passages` (if `words` is set) and other columns in an `others` struct."""
    if length < 1 or (words is not None and words < 1):
        raise ValueError("The length of a window must be positive.")
    text = F.col("text").cast("binary").alias("text")
    texts = docs.select(row_key().alias("key"), text)
    window_configs = {"spans": _WindowConfig(length, _to_byte_units, _find_byte_spans)}
    if words:
        window_configs["passages"] = _WindowConfig(words, _words, _find_word_spans)
    df = docs.select(row_key().alias("key"), text, pack_other_columns(docs))
    for name, config in window_configs.items():
        size = config.length
        spans = _compute_spans(
            texts, config, sorted({max(1, size // 3), size - size // 25, size}), crowd
        )
        df = df.join(spans.rows.withColumnRenamed("spans", name), "key", "left")
    return df.withColumns(
        {name: F.coalesce(name, F.array().cast(_SPANS_TYPE)) for name in window_configs}
    )


def _compute_spans(
    texts: DataFrame, windows: _WindowConfig, anchor_sizes: Sequence[int], crowd: int
) -> ScratchTable:
    """Return `key` and `spans` for each row of `texts` (`key`, binary `text`) that has a repeated window."""
    segments = _find_segments_with_shared_anchors(texts, windows, anchor_sizes[0])
    distinct_segments = _deduplicate_segments(segments.rows, texts, crowd)
    needs_larger_anchor = F.col("crowded") & F.lit(len(anchor_sizes) > 1)
    shards = distinct_segments.rows.filter(~needs_larger_anchor).select(
        "anchor", "digest", "text", "copies"
    )
    shards = shards.repartition(
        sizing.shuffle_partitions(texts.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    segment_spans = shards.mapInArrow(
        partial(_search_shards, windows=windows), "digest binary, start int, stop int"
    )
    if not distinct_segments.rows.filter(needs_larger_anchor).isEmpty():
        hot_segments = distinct_segments.rows.filter(needs_larger_anchor).selectExpr(
            "digest AS key", "explode(array_repeat(text, copies)) AS text"
        )
        hot_spans = _compute_spans(hot_segments, windows, anchor_sizes[1:], crowd)
        segment_spans = segment_spans.union(
            hot_spans.rows.select("key", F.inline("spans"))
        )
    segment_spans = settle(segment_spans)
    drop_scratch_tables(distinct_segments)
    text_spans = lookup_join(segments.rows, segment_spans, ["digest"]).selectExpr(
        "key", "struct(at + start AS start, at + stop AS stop) AS span"
    )
    sorted_spans = text_spans.groupBy("key").agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )
    spans = settle(
        sorted_spans.select("key", _merge_spans(F.col("spans")).alias("spans"))
    )
    drop_scratch_tables(segments, segment_spans)
    return spans


def _find_segments_with_shared_anchors(
    texts: DataFrame, windows: _WindowConfig, anchor_size: int
) -> ScratchTable:
    split_texts = partial(
        _split_into_segments, windows=windows, anchor_size=anchor_size
    )
    segments = settle(
        map_texts(texts, split_texts, "anchor long, digest binary, at int, size int")
    )
    shared_anchors = settle(segments.rows.groupBy("anchor").count().filter("count > 1"))
    candidates = settle(
        lookup_join(
            segments.rows,
            shared_anchors,
            ["anchor"],
            "left_semi",
            counts=shared_anchors.rows,
        )
    )
    drop_scratch_tables(segments, shared_anchors)
    return candidates


def _deduplicate_segments(
    segments: DataFrame, texts: DataFrame, crowd: int
) -> ScratchTable:
    """Return each distinct segment with its `text`, occurrence count (`copies`, capped at two) and hot-anchor flag (`crowded`)."""
    distinct_segments = settle(
        segments.groupBy("anchor", "digest").agg(
            F.least(F.count("*"), F.lit(2)).cast("int").alias("copies"),
            F.min(F.struct("key", "at", "size")).alias("place"),
        )
    )
    hot_anchors = (
        distinct_segments.rows.groupBy("anchor")
        .agg((F.count("*") > crowd).alias("crowded"))
        .filter("crowded")
    )
    flagged = lookup_join(
        distinct_segments.rows, settle(hot_anchors), ["anchor"], "left"
    ).fillna(False, "crowded")
    # A text has fewer segments than bytes, so the collected list is bounded by the text's size.
    segments_by_text = flagged.groupBy("place.key").agg(
        F.collect_list(F.struct("*")).alias("wanted")
    )
    substrings = texts.join(segments_by_text, "key").selectExpr(
        "inline(transform(wanted, w -> struct(w, substring(text, w.place.at + 1, w.place.size) AS text)))"
    )
    result = settle(
        substrings.toDF("w", "text").select(
            "w.anchor", "w.digest", "w.copies", "w.crowded", "text"
        )
    )
    drop_scratch_tables(distinct_segments)
    return result


def _split_into_segments(
    texts: list[bytes], windows: _WindowConfig, anchor_size: int
) -> Columns:
    columns = {name: [] for name in (TEXT_INDEX, "anchor", "digest", "at", "size")}
    length = windows.length
    for index, text in enumerate(texts):
        units, starts, stops = windows.units(text)
        for offset in range(0, len(units) - length + 1, CHUNK_BYTES):
            anchors, bounds = _select_anchors(
                units[offset : offset + CHUNK_BYTES + length - 1], length, anchor_size
            )
            segment_starts = [starts[offset + first] for first in bounds[:-1]]
            segments = [
                text[start : stops[offset + end + length - 2]]
                for start, end in zip(segment_starts, bounds[1:])
            ]
            columns[TEXT_INDEX] += [index] * len(segment_starts)
            columns["anchor"] += anchors
            columns["digest"] += map(xxhash.xxh3_128_digest, segments)
            columns["at"] += segment_starts
            columns["size"] += map(len, segments)
    return columns


def _select_anchors(
    units: np.ndarray, length: int, anchor_size: int
) -> tuple[list[int], list[int]]:
    """Return the segments' anchors and bounds: each segment's first window index, then the total window count."""
    hashes = _rolling_hashes(units, anchor_size)
    # Storing the position in the low bits breaks ties to the left and distinguishes occurrences of the same anchor.
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(length - anchor_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    starts = run_starts(minimizers)
    anchors = []
    bounds = []
    for anchor, start in zip(
        hashes.view(np.int64)[minimizers[starts] & _POSITION_MASK].tolist(),
        starts.tolist(),
    ):
        # Two segments are enough to show that an anchor repeats. Further repeats extend the last one, up to a size limit.
        if anchors[-2:] != [anchor, anchor] or start - bounds[-1] >= length:
            anchors.append(anchor)
            bounds.append(start)
    return anchors, [*bounds, len(minimizers)]


def _to_byte_units(text: bytes) -> tuple[np.ndarray, Sequence[int], Sequence[int]]:
    return np.frombuffer(text, np.uint8), range(len(text)), range(1, len(text) + 1)


def _words(text: bytes) -> tuple[np.ndarray, Sequence[int], Sequence[int]]:
    starts, stops = map(memoryview, word_boundaries(text))
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.split()), np.uint64, len(starts)
        ),
        starts,
        stops,
    )


def _rolling_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """Hash every sequence of `size` consecutive units."""
    hashes = units * _HASH_MULTIPLIERS[0]
    for step, multiplier in zip(_doubling_steps(size), _HASH_MULTIPLIERS[1:]):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts at which to combine an array with itself to aggregate over a sliding window of `width` entries."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _search_shards(
    batches: Iterable[pa.RecordBatch], windows: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Group anchor-sorted segments into shards, never splitting an anchor, and yield each shard's repeated spans."""
    shard, size, last_anchor = [], 0, None
    for batch in batches:
        for anchor, digest, text, copies in zip(*batch.to_pydict().values()):
            if size >= SHARD_BYTES and anchor != last_anchor:
                yield _find_shard_spans(shard, windows)
                shard, size = [], 0
            shard.append((digest, text, copies > 1))
            size, last_anchor = size + len(text), anchor
    if shard:
        yield _find_shard_spans(shard, windows)


def _find_shard_spans(
    shard: list[tuple[bytes, bytes, bool]], windows: _WindowConfig
) -> pa.RecordBatch:
    """Return the span of each run of repeated windows, relative to its segment."""
    digests, texts, copied = map(list, zip(*shard))
    segment_ids, starts, stops = windows.search(texts, np.array(copied), windows.length)
    span_digests = pa.array(digests, pa.binary()).take(segment_ids)
    return pa.record_batch(
        {
            "digest": span_digests,
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
        }
    )


def _find_byte_spans(
    texts: list[bytes], copied: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = b"".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64)
    suffixes = suffix_array(data)
    # Suffixes that begin with the same `length` bytes are adjacent and get the same prefix id.
    prefix_ids = np.cumsum(
        (permuted_lcp(data, suffixes) < length).take(suffixes), dtype=np.int32
    )
    mask_run_lengths = np.column_stack(
        [sizes - length + 1, np.full(len(sizes), length - 1)]
    ).ravel()
    is_window = np.repeat(np.tile([True, False], len(sizes)), mask_run_lengths).take(
        suffixes
    )
    windows = suffixes[is_window]
    equals_next = np.diff(prefix_ids[is_window]) == 0
    has_duplicate = np.repeat(copied, sizes).take(windows)
    repeated = np.sort(
        windows[
            np.append(equals_next, False)
            | np.append(False, equals_next)
            | has_duplicate
        ]
    )
    ends = np.cumsum(sizes)
    segment_ids = np.searchsorted(ends, repeated, "right")
    run_offsets = run_starts(repeated + segment_ids - np.arange(len(repeated)))
    starts = repeated[run_offsets] - (ends - sizes)[segment_ids[run_offsets]]
    return (
        segment_ids[run_offsets],
        starts,
        starts + np.diff(run_offsets, append=len(repeated)) + length - 1,
    )


def _find_word_spans(
    texts: list[bytes], copied: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = b" ".join(texts)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    starts, stops = word_boundaries(data)
    segment_ids = np.searchsorted(offsets, starts, "right") - 1
    stops = stops[length - 1 :]
    windows = np.flatnonzero(segment_ids[: len(stops)] == segment_ids[length - 1 :])
    bounds = zip(starts[windows].tolist(), stops[windows].tolist())
    digests = [xxhash.xxh3_128_digest(data[start:stop]) for start, stop in bounds]
    digest_counts = Counter(
        [*digests, *compress(digests, copied[segment_ids[windows]].tolist())]
    )
    repeated = windows[np.fromiter(map(digest_counts.get, digests), np.int64) > 1]
    run_offsets = run_starts(
        repeated + segment_ids[repeated] - np.arange(len(repeated))
    )
    first = repeated[run_offsets]
    last = repeated[run_offsets] + np.diff(run_offsets, append=len(repeated)) - 1
    return (
        segment_ids[first],
        starts[first] - offsets[segment_ids[first]],
        stops[last] - offsets[segment_ids[first]],
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. They come from disjoint runs of windows, so stops increase with starts."""
    first_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(span.start > F.get(spans, i - 1).stop, F.lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(span.stop < F.get(spans, i + 1).start, F.lit(True)),
    )
    return F.arrays_zip(first_spans.start, last_spans.stop).cast(_SPANS_TYPE)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans as a string, which Spark does not validate as UTF-8."""
    starts = F.array_prepend(spans.stop, 0)
    stops = F.array_append(spans.start, F.octet_length(text))
    parts = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(text, start + 1, stop - start).cast("string"),
    )
    return F.concat_ws("", parts)


def _utf8_boundary(text: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    boundary = position + 3 * direction
    for distance in (2, 1, 0):
        offset = position + distance * direction
        boundary = F.when(
            F.substring(text, offset + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf")),
            boundary,
        ).otherwise(offset)
    return boundary
