"""Per-document token counts from flat token files, which have no index, only a separator id after each document.

Files are split into blocks that tasks scan independently for the separator. A document may span many blocks, so a
prefix scan over per-block summaries finds the start offset of the document that continues into each block.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.steps import settle
from tickwright.plans import sizing

BLOCK_TOKENS = 2**20


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List `file` (a URI) and `n_bytes` for the files in a directory or matching a glob, without reading them."""
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr("_metadata.file_path AS file", "length AS n_bytes")


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return `file`, `doc_no` (zero-based), `first_token`, `n_tokens` and `terminated` for each document in `files`.

    `files` has the columns `file`, a URI that Arrow can open, and `n_bytes`. `dtype` is the NumPy type of a token
    id. Separators are not counted, and two consecutive separators produce an empty document. Tokens after a file's
    last separator form a document that is not `terminated`, and a trailing partial token is ignored. Empty files
    and rows containing nulls produce no documents. Duplicate file entries are read only once.
    """
    token_bytes = np.dtype(dtype).itemsize
    sizes = (
        files.groupBy("file")
        .agg(F.expr(f"max(n_bytes) DIV {token_bytes} AS size"))
        .dropna()
        .filter("size > 0")
    )
    blocks = sizes.selectExpr(
        "file", "size", f"explode(sequence(0L, size - 1, {block_tokens}L)) AS start"
    )
    blocks = blocks.repartition(
        sizing.shuffle_partitions(files.sparkSession), "file", "start"
    )

    def find_doc_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, start in zip(*batch.to_pydict().values()):
                tokens = _read_tokens(
                    file, start, min(block_tokens, size - start), dtype
                )
                doc_ends = np.flatnonzero(tokens == separator) + start
                if start + len(tokens) == size and tokens[-1] != separator:
                    doc_ends = np.append(doc_ends, size)
                yield pa.record_batch(
                    {
                        "file": [file],
                        "size": [size],
                        "start": [start],
                        "ends": [doc_ends],
                    }
                )

    scanned = settle(
        blocks.mapInArrow(
            find_doc_ends, "file string, size long, start long, ends array<long>"
        )
    ).rows
    with_offsets = scanned.join(_block_offsets(scanned), ["file", "start"])
    prev_ends = F.slice(F.concat(F.array("last_end"), "ends"), 1, F.size("ends"))
    docs = with_offsets.select(
        "*",
        F.posexplode(F.arrays_zip(prev_ends.alias("before"), "ends")).alias(
            "no", "bounds"
        ),
    )
    return docs.selectExpr(
        "file",
        "earlier + no AS doc_no",
        "bounds.before + 1 AS first_token",
        "bounds.ends - bounds.before - 1 AS n_tokens",
        "bounds.ends < size AS terminated",
    )


def _block_offsets(scanned: DataFrame) -> DataFrame:
    """Return, per block, the count (`earlier`) and last offset (`last_end`) of preceding document ends in its file.

    The window sorts only one small row per block, or about half a million rows for a 1 TB file.
    """
    summaries = scanned.selectExpr(
        "file", "start", "size(ends) AS n_ends", "array_max(ends) AS last_end"
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries.select(
        "file",
        "start",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "last_end"
        ),
    )


def _read_tokens(uri: str, start: int, count: int, dtype: str) -> np.ndarray:
    filesystem, path = FileSystem.from_uri(uri)
    token_bytes = np.dtype(dtype).itemsize
    with filesystem.open_input_file(path) as source:
        return np.frombuffer(
            source.read_at(count * token_bytes, start * token_bytes), dtype, count
        )
