"""Test helpers for building small inputs and comparing results."""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from tickwright import schemas
from tickwright.plans import sizing
from tickwright.queries import expected
from tickwright.sources.tables import SCHEMAS

MICROS_PER_SECOND = 1_000_000
START_EPOCH_SECONDS = 1_700_000_000

# Force the large-input code paths on tiny tables: split keys and disable broadcasting of lookup tables.
LARGE_INPUT_CONF = {
    sizing.MIN_SLICE_ROWS_SETTING: "2",
    sizing.MAX_BROADCAST_BYTES_SETTING: "0",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows and a flat DDL schema. Timestamps are given as epoch microseconds."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    column_names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(column_names, row, strict=True)) for row in rows], pa.schema(fields)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_ticks_df(
    spark: SparkSession, rows: Iterable[tuple[str, float, float]], first_seq: int = 0
) -> DataFrame:
    """Create ticks from (stock, price, seconds after START_EPOCH_SECONDS) tuples given in arrival order."""
    indexed_rows = enumerate(rows, first_seq)
    ticks = [
        (
            seq,
            stock,
            price,
            START_EPOCH_SECONDS * MICROS_PER_SECOND
            + round(seconds * MICROS_PER_SECOND),
        )
        for seq, (stock, price, seconds) in indexed_rows
    ]
    return table(spark, schemas.TICKS, ticks)


def create_ticks_from_prices(
    spark: SparkSession, prices: Mapping[str, Iterable[float]], step: float = 1
) -> DataFrame:
    """Create ticks from each stock's prices, spaced `step` seconds apart starting at START_EPOCH_SECONDS."""
    rows = (
        (stock, price, i * step)
        for stock, series in prices.items()
        for i, price in enumerate(series)
    )
    return create_ticks_df(spark, rows)


def payload(stock: str, price: float, seconds: float = 0) -> bytes:
    """Build a valid JSON message payload timestamped `seconds` after START_EPOCH_SECONDS."""
    return json.dumps(
        {"stock": stock, "price": price, "timestamp": START_EPOCH_SECONDS + seconds}
    ).encode()


def create_messages_df(
    spark: SparkSession, payloads: Iterable[bytes | None], first_offset: int = 0
) -> DataFrame:
    """Create messages at consecutive offsets, each with a broker timestamp of START_EPOCH_SECONDS + offset."""
    rows = [
        (offset, (START_EPOCH_SECONDS + offset) * MICROS_PER_SECOND, body)
        for offset, body in enumerate(payloads, first_offset)
    ]
    return table(spark, schemas.MESSAGES, rows)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given column expressions (all columns by default) as sorted tuples, nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_by_stock(df: DataFrame) -> dict[str, Row]:
    return {row["stock"]: row for row in df.collect()}


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_duckdb_query(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query against the tables in `data_dir`. The query may reference the library's shared CTEs."""
    return run_duckdb_statement(data_dir, expected.with_shared_ctes(query))


def run_duckdb_statement(data_dir: str, statement: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pandas()


def read_ordered_ticks(data_dir: str) -> pd.DataFrame:
    """Read the valid ticks in `data_dir`, ordered by stock, timestamp and sequence number."""
    return run_duckdb_query(
        data_dir,
        "SELECT seq, stock, price, ts_us, trade_date FROM valid_ticks ORDER BY stock, ts_us, seq",
    )


def assert_same_rows(
    actual_df: DataFrame | pd.DataFrame, expected_df: DataFrame | pd.DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""

    def to_sorted_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
        df = to_pandas(df) if isinstance(df, DataFrame) else df
        sort_columns = sorted(df.columns, key=lambda name: df[name].dtype.kind == "f")
        return df.sort_values(sort_columns, ignore_index=True)

    pd.testing.assert_frame_equal(
        to_sorted_pandas(actual_df), to_sorted_pandas(expected_df), rtol=0, atol=1e-9
    )


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return a DataFrame with the same rows and a function that reports how many times it has been scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / df.count()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the key names followed by the partition count for each hash shuffle in the physical plan."""
    plan = re.sub(r"#\d+L?", "", get_physical_plan(df))
    return [
        keys.split(", ")
        for keys in re.findall(r"Exchange hashpartitioning\((.*?, \d+)\), [A-Z]", plan)
    ]


@contextmanager
def run_together(
    request: pytest.FixtureRequest, run: Callable[..., object]
) -> Iterator[Callable[..., object]]:
    """Call `run` concurrently with the parameters of every selected test that uses this fixture.

    Tiny Spark jobs spend most of their time waiting, so this saves minutes. Yields a function that takes
    the same parameters and returns the result of the matching `run` call, or re-raises its exception.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=8)
    futures = {frozenset(case.items()): pool.submit(run, **case) for case in cases}
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
