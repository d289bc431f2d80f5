"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance `radius` share a bit-flipped variant that is about half the radius from
each. Every distinct fingerprint emits its variants, the shuffle co-locates equal variants, and fingerprints
that share a variant are verified and linked.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm import parcels
from tickwright.llm.components import connected_components
from tickwright.llm.steps import settle
from tickwright.llm.texts import map_each_text, pack_other_columns, row_key, run_starts
from tickwright.plans import sizing
from tickwright.plans.joins import lookup_join

BITS = 64
SEED = 42

# A variant and the index of the flip mask that recovers its original fingerprint.
_VARIANT_DTYPE = np.dtype([("variant", "<u8"), ("flip", "<u2")])


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits) and `component_id` for every row of `docs` (`doc_id`, `text`).

    Documents are linked if their fingerprints differ in at most `radius` bits, and `component_id` is the smallest
    id in the connected component. Null ids are ignored, so it is null only if all ids in the component are null.
    Texts that are null or have no words get fingerprint zero and are linked as usual. Duplicate rows are preserved.

    Fingerprints are deduplicated first, so a group of exact duplicates costs as much to search as one document.
    """
    fingerprints = settle(compute_fingerprints(docs, shingle_words)).rows
    distinct_fingerprints = settle(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    ).rows
    roots = connected_components(
        link_similar_fingerprints(distinct_fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = settle(with_roots).rows
    component_ids = settle(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components = settle(
        lookup_join(with_roots, component_ids, ["root"]).select(
            "fingerprint", "component_id"
        )
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate `docs`, keeping the document with the smallest id in each near-duplicate cluster.

    Exactly one row per cluster is kept, even with null or duplicate ids: null ids sort last, and ties are broken
    by a hash of the text. Texts that are null or have no words fall into the same cluster.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), row_key())
    keyed_docs = docs.select(sort_key.alias("doc_id"), "text", pack_other_columns(docs))
    canonical_ids = settle(
        near_duplicates(keyed_docs, shingle_words, radius)
        .filter("doc_id = component_id")
        .select("doc_id")
    ).rows
    # The join's shuffle also co-locates duplicate rows, so the texts are shuffled only once.
    deduplicated = keyed_docs.join(
        canonical_ids.hint("merge"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return deduplicated.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the SimHash `fingerprint`: the bits set in more than half of the text's shingle hashes.

    Only ASCII letters are lowercased, repeated shingles all count, and a text shorter than a shingle is one shingle.
    """

    def compute_simhash(text: bytes) -> tuple[int]:
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return (int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0]),)

    return map_each_text(
        docs.select("doc_id", "text"), compute_simhash, "fingerprint long"
    )


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame, radius: int = 3
) -> DataFrame:
    """Return edges (`a`, `b`) that connect, directly or transitively, all `fingerprint` values within `radius` bits.

    Variants are shuffled as packed records of ten bytes each. No variant can be a hot key, since only the
    fingerprints in its small Hamming ball can emit it.
    """
    if not 0 <= radius <= 6:
        raise ValueError(
            "The radius must be between 0 and 6 bits; the balls are too large beyond that."
        )
    inner_masks, outer_masks = _flip_masks(radius)
    flip_masks = np.concatenate([inner_masks, outer_masks])
    expected_variants = len(inner_masks) + len(outer_masks) / 2 ** (radius // 2 + 1)
    shards = parcels.shard_count(
        distinct_fingerprints.sparkSession,
        distinct_fingerprints.count() * expected_variants,
    )
    chunk_size = math.ceil(parcels.RECORDS_PER_BATCH / expected_variants)

    def emit_variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            for start in range(0, len(fingerprints), chunk_size):
                variants = _generate_variants(
                    fingerprints[start : start + chunk_size], inner_masks, outer_masks
                )
                yield parcels.pack(variants, variants["variant"], shards)

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        return _build_edges(
            parcels.unpack(shard["parcel"].to_pylist(), _VARIANT_DTYPE),
            flip_masks,
            radius,
        )

    # Fingerprints are much smaller than their variants, so partitioning by stored size would create too few tasks.
    repartitioned = distinct_fingerprints.select("fingerprint").repartition(
        sizing.shuffle_partitions(distinct_fingerprints.sparkSession), "fingerprint"
    )
    shuffled = parcels.deliver(
        repartitioned.mapInArrow(emit_variants, parcels.PACKED_SCHEMA)
    )
    return shuffled.groupBy("shard").applyInArrow(build_shard_edges, "a long, b long")


def _flip_masks(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the inner masks, which flip up to `radius // 2` bits, and the outer masks, which flip one more (odd radius only)."""

    def build_masks(bit_counts: Iterable[int]) -> np.ndarray:
        return np.array(
            [
                sum(1 << bit for bit in bits)
                for n in bit_counts
                for bits in combinations(range(BITS), n)
            ],
            np.uint64,
        )

    half_radius = radius // 2
    return build_masks(range(half_radius + 1)), build_masks(
        range(half_radius + 1, radius - half_radius + 1)
    )


def _generate_variants(
    fingerprints: np.ndarray, inner_masks: np.ndarray, outer_masks: np.ndarray
) -> np.ndarray:
    """XOR each fingerprint with every inner mask, and with the outer masks that only clear bits.

    If two fingerprints differ in an odd number of bits, one of them has the majority of those bits set. It clears
    them and the other flips the rest, so no other outer mask is needed.
    """
    flip_masks = np.concatenate([inner_masks, outer_masks])
    should_emit = np.ones((len(fingerprints), len(flip_masks)), bool)
    should_emit[:, len(inner_masks) :] = (
        fingerprints[:, None] & outer_masks
    ) == outer_masks
    fingerprint_indices, mask_indices = np.divmod(
        np.flatnonzero(should_emit).astype(np.uint32), np.uint32(len(flip_masks))
    )
    variants = np.empty(len(mask_indices), _VARIANT_DTYPE)
    variants["variant"], variants["flip"] = (
        fingerprints.take(fingerprint_indices) ^ flip_masks.take(mask_indices),
        mask_indices,
    )
    return variants


def _build_edges(variants: np.ndarray, flip_masks: np.ndarray, radius: int) -> pa.Table:
    """Link fingerprints that share a variant to the fingerprint nearest that variant, if within `radius` bits of it.

    At any variant needed to match a pair, the nearest fingerprint is within half the radius of the variant and
    therefore within `radius` of all the others. This star graph has the same connectivity as linking all pairs.
    """
    variants = variants.take(np.argsort(variants["variant"]))
    equals_next = variants["variant"][1:] == variants["variant"][:-1]
    collisions = variants[np.append(equals_next, False) | np.append(False, equals_next)]
    masks = flip_masks[collisions["flip"]]
    members = collisions["variant"] ^ masks
    members = members[
        np.lexsort(
            (members.view(np.int64), np.bitwise_count(masks), collisions["variant"])
        )
    ]
    starts = run_starts(collisions["variant"])
    hubs = np.repeat(members[starts], np.diff(starts, append=len(members)))
    is_match = (hubs != members) & (np.bitwise_count(hubs ^ members) <= radius)
    pairs = np.unique(
        np.sort(np.stack([hubs[is_match], members[is_match]], axis=1), axis=1), axis=0
    ).view(np.int64)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
