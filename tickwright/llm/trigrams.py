"""Word trigram hashing, sharded so that each pass over the texts processes one shard of the trigrams."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickwright.llm.texts import CHUNK_BYTES, splitmix64, split_batches

# The start and end markers are whitespace characters, so they can't collide with a real word.
_BEGIN, _END = b"\t", b"\n"

_BLOCK_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def text_column(df: DataFrame) -> Column:
    """Return `text` in a type that `hash_trigrams` accepts. Strings are not cast, as that would copy every value."""
    return (
        F.col("text")
        if df.select("text").schema[0].dataType == StringType()
        else F.col("text").cast("binary")
    )


def split_batches_for_pass(
    batches: Iterable[pa.RecordBatch], passes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks, using larger chunks when each pass processes only a subset of the words."""
    return split_batches(batches, CHUNK_BYTES * min(passes, 4))


def hash_trigrams(
    texts: pa.Array, share: int = 0, passes: int = 1
) -> tuple[np.ndarray, ...]:
    """Return each trigram's text index, in order, and the hashes of its first, middle and last word.

    Texts that contain words are padded with two start markers and one end marker. Trigrams are sharded by their
    middle word. `share` is the shard index, and only the words in that shard's trigrams are hashed.
    """
    text_bytes, starts, ends, word_offsets = _tokenize_with_markers(texts)
    lengths = (ends - starts).astype(np.uint8)
    shard_hashes = text_bytes[1:][starts] * 37 + text_bytes[ends] * 101 + lengths * 73
    in_shard = shard_hashes.astype(np.uint32) * passes >> 8 == share
    empty_text_offsets = word_offsets[:-1][np.diff(word_offsets) == 3]
    in_shard[word_offsets[:-1]] = in_shard[word_offsets[1:] - 1] = in_shard[
        empty_text_offsets + 1
    ] = False
    needs_hash = in_shard.copy()
    needs_hash[1:] |= in_shard[:-1]
    needs_hash[:-1] |= in_shard[1:]
    word_indices = np.flatnonzero(needs_hash)
    starts = starts[word_indices]
    middle_indices = np.flatnonzero(in_shard[word_indices])
    hashes = _hash_words(text_bytes[1:], starts, ends[word_indices] - starts)
    text_indices = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(word_indices[middle_indices], word_offsets)),
    )
    return (
        text_indices,
        hashes[middle_indices - 1],
        hashes[middle_indices],
        hashes[middle_indices + 1],
    )


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Combine n-gram hashes with word hashes to produce (n+1)-gram hashes."""
    return (ngram_hashes << 1 | ngram_hashes >> 63) ^ word_hashes


def _tokenize_with_markers(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return a buffer of the texts with markers, word start and end offsets, and each text's first word index.

    Byte offsets exclude the buffer's leading space. The last array ends with the total word count.
    """
    binary_type = pa.large_binary()
    prefix, suffix, space = (
        pa.scalar(part, binary_type)
        for part in (_BEGIN + b" " + _BEGIN, _END + b" ", b" ")
    )
    padded = pc.binary_join_element_wise(
        prefix, texts.cast(binary_type), suffix, space, null_handling="replace"
    )
    _, offsets_buffer, data_buffer = padded.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(padded) + 1)
    text_bytes = np.frombuffer(
        b"".join([b" ", data_buffer[: text_offsets[-1]], b" " * 8]), np.uint8
    )
    in_word = (text_bytes != 0x20) & (text_bytes - 0x09 > 0x0D - 0x09)
    in_word[1:][
        np.concatenate([text_offsets[:-1], text_offsets[:-1] + 2, text_offsets[1:] - 2])
    ] = True
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return (
        text_bytes,
        boundaries[::2],
        boundaries[1::2],
        np.searchsorted(boundaries, text_offsets) // 2,
    )


def _hash_words(
    data: bytes | np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each whole word in 8-byte blocks. `data` must have 8 bytes of padding after the last word."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (blocks[positions] & _BLOCK_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * _GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) >> 3
    group_starts = np.cumsum(n_extra_blocks) - n_extra_blocks
    word_indices = np.repeat(long_words, n_extra_blocks)
    offsets = 8 * (
        np.arange(1, len(word_indices) + 1) - np.repeat(group_starts, n_extra_blocks)
    )
    hashes[long_words] += np.add.reduceat(
        hash_blocks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
        group_starts,
    )
    hashes[long_words] = splitmix64(hashes[long_words])
    return hashes


BEGIN, END = _hash_words(_BEGIN + _END + bytes(8), np.arange(2), np.ones(2, np.int64))
