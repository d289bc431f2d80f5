"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    key row_key others spans kept size score count rank offset block shard position fingerprint component_id
    gram weight n_words target name template host verdict distance
""".split()


def generate_text(
    seed: int, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a text of random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) rows, adding `CONFLICTING_COLUMNS`."""
    padded = [
        (*row, *(None,) * (4 - len(row)), row[1] and len(row[1]) or None)
        for row in rows
    ]
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, padded))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_tuples` (nulls first)."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
