"""Tick history maintenance: loading, compaction, cleaning and backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.functions.times import trade_date
from tickwright.operators import daily
from tickwright.operators.forecast import with_forecast
from tickwright.operators.summaries import finalize_stats
from tickwright.operators.ticks import distinct_ticks, invalid_rows, valid_ticks
from tickwright.plans.joins import lookup_join
from tickwright.plans.scratch import materialize, scratch_scope
from tickwright.sources import history
from tickwright.sources.messages import (
    select_valid_ticks,
    parse_messages,
    select_rejected_messages,
)
from tickwright.sources.stores import AppendTable, DatePartitionedTable, OverwriteTable

RETAINED_DATES = 5


def load_history(
    spark: SparkSession, path: str, quarantine: OverwriteTable
) -> DataFrame:
    """Parse a CSV history once into a scratch table of ticks, and quarantine malformed lines."""
    parsed = materialize(
        _with_line_no(
            _clear_non_rejected_text(
                history.parse_lines(history.read_lines(spark, path))
            )
        )
    )
    quarantine.replace(
        history.with_original_names(history.rejected_lines(parsed), path)
    )
    return history.accepted_lines(parsed, "line_no")


class CompactedHistory:
    """CSV history compacted into typed Parquet, partitioned by the UTC date of each tick."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ticks = DatePartitionedTable(
            spark,
            f"{folder}/ticks",
            f"{schemas.TICKS}, line_no bigint, trade_date date",
        )
        self.quarantine = OverwriteTable(
            spark, f"{folder}/rejected_lines", schemas.REJECTED_LINES
        )

    def compact(self, lines: DataFrame) -> None:
        """Overwrite the date partitions present in `lines`, and the quarantined lines from the same source files.

        Partitions are overwritten in full, so pass every file with ticks for those dates, including late arrivals.
        Ticks are not shuffled: files are in arrival order, so each task writes to only a few partitions.
        """
        parsed = history.parse_lines(lines)
        with scratch_scope():
            source_files = lines.select("file_name").distinct()
            retained_rejects = lookup_join(
                self.quarantine.read(), source_files, ["file_name"], "left_anti"
            )
            self.quarantine.replace(
                retained_rejects.unionByName(history.rejected_lines(parsed))
            )
        self.ticks.replace_dates(
            _with_line_no(history.accepted_lines(parsed)).withColumn(
                "trade_date", trade_date()
            )
        )


class RetainedHistory:
    """A tick history that rolls expired dates up into per-stock summaries, so statistics still include them.

    Statistics use a date's raw ticks while they exist and its summaries afterwards, so an interrupted or repeated
    expiry never loses or double-counts a tick.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.ticks = DatePartitionedTable(
            spark, f"{folder}/ticks", f"{schemas.TICKS}, trade_date date"
        )
        self.summaries = DatePartitionedTable(spark, f"{folder}/expired", daily.SCHEMA)

    def store(self, ticks: DataFrame) -> None:
        """Overwrite the date partitions present in `ticks`, even expired ones. Pass all ticks for each date."""
        self.ticks.replace_dates(ticks.withColumn("trade_date", trade_date()))

    def expire(self, keep_dates: int = RETAINED_DATES) -> None:
        """Summarise all but the latest `keep_dates` dates with ticks, then drop their tick partitions."""
        stored_dates = self.ticks.partitions().keys()
        expiring_dates = (
            stored_dates
            & sorted(stored_dates | self.summaries.partitions().keys(), reverse=True)[
                keep_dates:
            ]
        )
        if expiring_dates:
            with scratch_scope():
                summaries = daily.daily_summaries(self.ticks.read(expiring_dates))
                self.summaries.replace_dates(summaries.hint("rebalance", "trade_date"))
            self.ticks.drop_dates(expiring_dates)

    def statistics(self) -> DataFrame:
        """Return each stock's `kept_ticks` and `expired_ticks` counts, with statistics and a forecast over both."""
        expired = self.summaries.read(
            self.summaries.partitions().keys() - self.ticks.partitions().keys()
        )
        retained = daily.daily_summaries(self.ticks.read()).withColumn(
            "kept", F.col("line.n")
        )
        totals = daily.cumulative_daily_summaries(
            retained.unionByName(expired.withColumn("kept", F.lit(0)))
        ).withColumns(
            {
                "kept_ticks": F.sum("kept").over(daily.cumulative_date_window()),
                "later": F.lead("trade_date").over(daily.date_window()),
            }
        )
        metric_cols = (
            "avg_price",
            "volatility",
            "min_price",
            "max_price",
            "current_price",
            "predicted_next",
        )
        stats = with_forecast(finalize_stats(totals.filter("later IS NULL")), horizon=1)
        return stats.selectExpr(
            "stock",
            "kept_ticks",
            "total_ticks - kept_ticks AS expired_ticks",
            *metric_cols,
        )


class CleanHistory:
    """A validated and deduplicated tick table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ticks = OverwriteTable(
            spark, f"{folder}/ticks", f"{schemas.TICKS}, copies bigint"
        )
        self.quarantine = OverwriteTable(spark, f"{folder}/invalid_rows", schemas.TICKS)

    def rebuild(self, raw_ticks: DataFrame) -> None:
        """Validate and deduplicate raw ticks, overwriting the tick and quarantine tables."""
        self.quarantine.replace(invalid_rows(raw_ticks))
        self.ticks.replace(distinct_ticks(valid_ticks(raw_ticks)))


class MergedHistory:
    """A tick table, partitioned by UTC date, that is backfilled from retained messages.

    The table is append-only and each merge commits atomically, so an interrupted merge is safe to rerun.
    """

    _TICK = ["trade_date", "stock", "price", "ts"]

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{schemas.TICKS}, backfilled boolean, trade_date date"
        self.ticks = AppendTable(
            spark, f"{folder}/ticks", schema, partition_by=["trade_date"]
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/rejected_messages", schemas.REJECTED_MESSAGES
        )

    def seed(self, ticks: DataFrame) -> None:
        """Load the initial ticks, including duplicates. Subsequent calls are no-ops."""
        self.ticks.append(
            ticks.withColumns({"backfilled": F.lit(False), "trade_date": trade_date()}),
            "seed",
        )

    def merge(self, messages: DataFrame) -> None:
        """Insert the distinct ticks from `messages` that are not yet in the table, matched at the history's precision.

        Only the date partitions present in the messages are read.
        """
        with scratch_scope():
            parsed = materialize(parse_messages(messages))
            join_keys = ["msg_partition", "msg_offset", "broker_ts"]
            self.quarantine.append(
                select_rejected_messages(parsed).join(
                    self.quarantine.read(), join_keys, "anti"
                )
            )

            incoming_ticks = history.archive_rows(
                select_valid_ticks(parsed)
            ).withColumn("trade_date", trade_date())
            (dates,) = incoming_ticks.agg(F.collect_set("trade_date")).first()
            existing_ticks = (
                self.ticks.read()
                .filter(F.col("trade_date").isin(dates))
                .select(self._TICK)
            )
            # Unlike a join, aggregating the union collapses duplicates map-side, before the shuffle.
            missing_ticks = (
                incoming_ticks.unionByName(existing_ticks, allowMissingColumns=True)
                .groupBy(self._TICK)
                .agg(
                    F.min("seq").alias("seq"),
                    F.expr("every(seq IS NOT NULL) AS backfilled"),
                )
                .filter("backfilled")
            )
            self.ticks.append(missing_ticks.hint("rebalance", "trade_date"))


def _with_line_no(df: DataFrame) -> DataFrame:
    """Add a unique `line_no` as the tiebreaker for `history.HISTORY_ORDER`. It is stable once the rows are written."""
    return df.withColumn("line_no", F.monotonically_increasing_id())


def _clear_non_rejected_text(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "line_text", F.when(F.col("line_class") == history.REJECTED, F.col("line_text"))
    )
