"""Utilities for processing whole texts in size-bounded chunks in Python tasks, plus tokenization and normalization."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Words are delimited by ASCII whitespace, exactly as in `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are about a dozen times the size of the input text and should roughly fit in the CPU cache.
CHUNK_BYTES = 2**18

# A kernel that doesn't return one row per text uses this key for the index of each output row's source text.
TEXT_INDEX = "text_index"

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]
Kernel = Callable[[list[bytes]], Columns]


def row_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids and distinguishes identical texts by id."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias(
        "row_key"
    )


def pack_other_columns(docs: DataFrame) -> Column:
    """Pack all columns except `text` into an `others` struct to avoid name collisions with intermediate columns."""
    escaped_names = [name.replace("`", "``") for name in docs.columns if name != "text"]
    return F.struct(*(F.col(f"`{name}`") for name in escaped_names)).alias("others")


def map_texts(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Replace the `text` column with the `schema` columns computed by `kernel`. Other columns pass through.

    The kernel receives a chunk of whole texts as UTF-8 bytes, with nulls replaced by empty texts.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    output_schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            outputs, passthrough = kernel(texts), chunk.drop_columns("text").columns
            if TEXT_INDEX in outputs:
                passthrough = [
                    column.take(pa.array(outputs[TEXT_INDEX], pa.int64()))
                    for column in passthrough
                ]
            computed = [
                pa.array(outputs[field.name], field.type)
                for field in list(arrow_schema)[len(passthrough) :]
            ]
            yield pa.RecordBatch.from_arrays(
                [*passthrough, *computed], schema=arrow_schema
            )

    return df.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        apply_kernel, output_schema
    )


def map_each_text(
    df: DataFrame, func: Callable[[bytes], tuple], schema: str
) -> DataFrame:
    """Like `map_texts`, but for work vectorised within a text: `func` returns the output values for one text."""
    column_names = StructType.fromDDL(schema).names
    return map_texts(
        df, lambda texts: dict(zip(column_names, zip(*map(func, texts)))), schema
    )


def filter_by_text(df: DataFrame, predicate: Callable[[bytes], bool]) -> DataFrame:
    """Return the rows whose `text` satisfies `predicate`, with all columns. Nulls are treated as empty texts."""

    @F.arrow_udf("boolean")
    def matches_predicate(texts: pa.Array) -> pa.Array:
        return pa.array([predicate(text.as_py() or b"") for text in texts], pa.bool_())

    return df.where(matches_predicate(F.col("text").cast("binary")))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield each chunk of rows with a list of its binary `text` values, replacing nulls with empty bytes."""
    for chunk in split_batches(batches, CHUNK_BYTES):
        yield chunk, [text or b"" for text in chunk["text"].to_pylist()]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with roughly `target_bytes` of `text` each."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        starts = run_starts((np.cumsum(row_sizes) - row_sizes) // target_bytes)
        for start, end in zip(starts, [*starts[1:], len(row_sizes)]):
            yield batch.slice(start, end - start)


def word_boundaries(
    text: bytes, marker_offsets: Sequence[int] | np.ndarray = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word. Bytes at `marker_offsets` always count as word bytes."""
    in_word = np.frombuffer(
        bytearray(b" " + text + b" ").translate(_IS_WORD_BYTE), bool
    )
    in_word[1:][np.asarray(marker_offsets, np.intp)] = True
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` found in `sorted_values`, and the index of each match in `sorted_values`."""
    if not len(sorted_values):
        return np.zeros(len(queries), bool), np.empty(0, np.intp)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    found = sorted_values[indices] == queries
    return found, indices[found]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TextNormalizer:
    """Lowercases the characters that `keep` accepts and collapses each run of other characters into one space."""

    BLANK = ord(" ")

    def __init__(self, keep: Callable[[str], bool]):
        self._keep = keep
        self._table: np.ndarray | None = None

    def code_points(self, text: bytes) -> np.ndarray:
        """Return the code points of the normalized text, with a leading and trailing space."""
        raw_points = np.frombuffer(
            f" {text.decode(errors='replace')} ".encode("utf-32-le"), np.uint32
        )
        if self._table is None:
            self._table = np.zeros(0x110000, np.uint32)
        normalized = self._table.take(raw_points)
        if not normalized.all():
            for code_point in np.unique(raw_points[normalized == 0]):
                character = chr(code_point)
                self._table[code_point] = (
                    ord(character.lower()[0]) if self._keep(character) else self.BLANK
                )
            normalized = self._table.take(raw_points)
        keep_mask = normalized != self.BLANK
        keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
        keep_mask[0] = True
        return normalized[keep_mask]

    def string(self, text: bytes) -> str:
        """Return the normalized text without leading or trailing spaces."""
        return self.code_points(text)[1:-1].tobytes().decode("utf-32-le")
