"""Tests for the block-wise separator scan against a reference that splits whole files."""

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import table, collect_sorted_tuples
from tickwright.llm.token_counts import count_tokens, list_token_files

SEPARATOR_TOKEN_ID = 0x0102
FILES_SCHEMA = "file string, n_bytes bigint"


def split(file_name, tokens):
    end_offsets = [
        offset for offset, token in enumerate(tokens) if token == SEPARATOR_TOKEN_ID
    ]
    end_offsets += [len(tokens)] if tokens and tokens[-1] != SEPARATOR_TOKEN_ID else []
    bounds = zip([0, *(end + 1 for end in end_offsets)], end_offsets)
    return [
        (file_name, doc_no, start, end - start, end < len(tokens))
        for doc_no, (start, end) in enumerate(bounds)
    ]


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 10_000)]
)
def test_finds_documents_regardless_of_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    tokens_by_file = {
        "empty": [],
        "separators": [SEPARATOR_TOKEN_ID] * 3,
        "long": [5] * 500 + [SEPARATOR_TOKEN_ID, 6],
        "bytes-of-a-separator-across-tokens": [0x0200, 0x0001] * 4,
        "mixed": np.random.default_rng(0)
        .choice([SEPARATOR_TOKEN_ID, 1, 2, 3, 4, 5], 300)
        .tolist()
        + [SEPARATOR_TOKEN_ID],
    }
    (token_dir := tmp_path / "with blank").mkdir()
    for file_name, tokens in tokens_by_file.items():
        (token_dir / file_name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\2" * (file_name == "long")
        )
    files_df = list_token_files(spark, str(token_dir))
    invalid_files_df = table(spark, FILES_SCHEMA, [(None, 4), ("file:/nowhere", None)])
    counts_df = count_tokens(
        with_conflicting_columns(files_df.union(files_df).union(invalid_files_df)),
        SEPARATOR_TOKEN_ID,
        dtype,
        block_tokens,
    )
    actual = collect_sorted_tuples(
        counts_df,
        "substring_index(file, '/', -1)",
        "doc_no",
        "first_token",
        "n_tokens",
        "terminated",
    )
    assert actual == sorted(
        row
        for file_name, tokens in tokens_by_file.items()
        for row in split(file_name, tokens)
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(table(spark, FILES_SCHEMA, []), SEPARATOR_TOKEN_ID).isEmpty()
