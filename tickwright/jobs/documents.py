"""Serialise reports and payloads as nested JSON documents for web clients.

A watchlist document is a single row. The market document may be too large for one task, so executors write it
in fragments, one line per array entry. Concatenating the files in path order yields the full document.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.jobs.report import MIN_REPORT_ROWS, analyse, get_report_timestamp
from tickwright.operators.correlation import correlate
from tickwright.operators.pairs import PAIR_KEYS
from tickwright.operators.ticks import join_watchlists
from tickwright.plans import measures
from tickwright.plans.joins import prefilter_by_keys
from tickwright.plans.scratch import materialize
from tickwright.plans.series import Series
from tickwright.sources.folders import Writer
from tickwright.sources.results import SECTIONS, Report, make_json_writer
from tickwright.sources.stores import VersionedStore

HEADLINE_FIELDS = ("total_messages", "uptime_seconds", "active_stocks", "anomaly_count")


def build_watchlist_documents(
    ticks: DataFrame,
    watchlists: DataFrame,
    as_of: datetime | None = None,
    min_rows: int = MIN_REPORT_ROWS,
) -> DataFrame:
    """Build one report document per watchlist whose stocks have at least `min_rows` ticks in total.

    Only watchlisted stocks are analysed, and each is analysed once even if it is on several watchlists.
    Document size scales with the watchlist size, not the tick count.
    """

    def collect_sorted(df: DataFrame) -> Column:
        return F.sort_array(F.collect_list(F.struct(*df.drop("watchlist_id").columns)))

    def build_section(name: str) -> Column:
        fields = ", ".join(
            f"member.{name}.{field}" for field in members.schema[name].dataType.names
        )
        return F.expr(
            f"transform(members, member -> struct(member.stock, {fields})) AS {name}"
        )

    members = join_watchlists(
        analyse(prefilter_by_keys(ticks, watchlists, ["stock"])), watchlists
    )
    watchlist_summaries = members.groupBy("watchlist_id").agg(
        F.sum("descriptive.count").alias("total_rows"),
        collect_sorted(members).alias("members"),
    )
    correlation = correlate(ticks, watchlists)
    pairs = correlation.pairs.drop("rows_used")
    return (
        watchlist_summaries.filter(f"total_rows >= {min_rows}")
        .join(correlation.status, "watchlist_id")
        .join(
            pairs.groupBy("watchlist_id").agg(collect_sorted(pairs).alias("pairs")),
            "watchlist_id",
            "left",
        )
        .select(
            "watchlist_id",
            F.lit(get_report_timestamp(as_of)).alias("timestamp"),
            "total_rows",
            F.col("members.stock").alias("stocks"),
            *(build_section(name) for name in SECTIONS),
            F.expr(
                "struct(status, rows_used, coalesce(pairs, array()) AS pairs) AS correlation"
            ),
        )
    )


def publish_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write the documents as a new version in JSON Lines format and read them back."""
    spark = documents.sparkSession
    store = VersionedStore(spark, path)
    store.publish(make_json_writer(documents))
    return spark.read.schema(documents.schema).json(store.latest().path)


def market_document_writer(
    headline: DataFrame, snapshot: DataFrame, report: Report
) -> Writer:
    """Return a writer for the headline KPIs, the snapshot as `stocks` and the report as `batch` (null if absent).

    Each array is written to a `piece=<number>-<name>` partition, preceded by its JSON prefix.
    """
    headline_json = (
        headline.select(_to_json(*HEADLINE_FIELDS)).first()[0].removesuffix("}")
    )
    arrays = {
        "stocks": (f'{headline_json},"stocks":[', _to_json_array_entries(snapshot))
    }
    suffix = '],"batch":null}'
    status = F.col("correlation_status").alias("status")
    if summary := report.summary.select(
        _to_json("timestamp", "total_rows"), _to_json(status, "rows_used")
    ).first():
        totals_json, corr_json = (text.removesuffix("}") for text in summary)
        stock_json = F.expr("regexp_extract(to_json(array(stock)), '(?s)^.(.*).$')")
        arrays["names"] = (
            f'],"batch":{totals_json},"stocks":[',
            _to_json_array_entries(report.stocks, text=stock_json),
        )
        arrays |= {
            name: (f'],"{name}":[', _to_json_array_entries(report.section(name)))
            for name in SECTIONS
        }
        arrays["pairs"] = (
            f'],"correlation":{corr_json},"pairs":[',
            _to_json_array_entries(report.pairs, PAIR_KEYS),
        )
        suffix = "]}}}"

    def make_line_df(text: str) -> DataFrame:
        return headline.sparkSession.range(1, numPartitions=1).select(
            F.array().alias("key"), F.lit(text).alias("line")
        )

    fragments = {
        name: make_line_df(prefix).union(entries)
        for name, (prefix, entries) in arrays.items()
    } | {"end": make_line_df(suffix)}
    labelled_dfs = (
        df.withColumn("piece", F.lit(f"{i}-{name}"))
        for i, (name, df) in enumerate(fragments.items())
    )
    lines = materialize(reduce(DataFrame.union, labelled_dfs)).orderBy("piece", "key")
    return lines.select("piece", "line").write.partitionBy("piece").text


def document_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read each array entry of a stored market document as `section`, 1-based `entry_no` and JSON `entry`."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.substring_index("piece", "-", -1).alias("section"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line_no"),
        F.expr("trim(LEADING ',' FROM value) AS entry"),
    )
    series = Series.of(
        materialize(lines), ["section"], ("file_name", "file_block_start", "line_no")
    )
    numbered_lines = series.scan(before={"entry_no": measures.count()}).rows
    return numbered_lines.filter("entry_no > 0").select("section", "entry_no", "entry")


def _to_json_array_entries(
    df: DataFrame, sort_cols: tuple[str, ...] = ("stock",), text: Column | None = None
) -> DataFrame:
    """Return a sort `key` and a JSON `line` per row, prefixing every line but the first with a comma."""
    entries = df.select(
        F.array(*sort_cols).alias("key"),
        (_to_json("*") if text is None else text).alias("line"),
    )
    separator = F.when(
        F.col("key") > entries.agg(F.min("key")).scalar(), ","
    ).otherwise("")
    return entries.withColumn("line", F.concat(separator, "line"))


def _to_json(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
