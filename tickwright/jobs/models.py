"""Small precomputed tables that let downstream queries avoid rescanning the ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.times import trade_date
from tickwright.operators.evaluation import score_models
from tickwright.operators.forecast import fit_lines
from tickwright.operators.sketches import daily_price_sketches, percentile_rollup
from tickwright.operators.ticks import checksum
from tickwright.sources.stores import DatePartitionedTable, OverwriteTable


class ForecastModels:
    """Persisted ridge regression models, one per stock."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """
            stock string, slope double, intercept double, data_points bigint, r2 double, rmse double,
            mean_price double, last_ts timestamp
        """
        self.table = OverwriteTable(spark, path, schema)

    def train(self, ticks: DataFrame) -> None:
        """Fit all models and overwrite the model table."""
        self.table.replace(fit_lines(ticks))

    def score(self, holdout_ticks: DataFrame) -> DataFrame:
        """Return the stored models' predictions alongside the actual subsequent prices."""
        return score_models(self.table.read(), holdout_ticks)


class PriceSketches:
    """Persisted quantile sketches, one per stock and UTC date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "stock string, tick_count bigint, sketch binary, checksum decimal(38,0), trade_date date"
        self.table = DatePartitionedTable(spark, path, schema)

    def update(self, ticks: DataFrame) -> None:
        """Compute sketches for dates that are new or have changed due to late-arriving ticks or price corrections.

        Other partitions are left untouched. Pass either all ticks for a date or none.
        """
        if self.table.partitions():
            incoming = ticks.groupBy(trade_date().alias("trade_date")).agg(checksum())
            stored = self.table.read().groupBy("trade_date").agg(F.sum("checksum"))
            ticks = ticks.filter(
                trade_date().isin(
                    [row["trade_date"] for row in incoming.subtract(stored).collect()]
                )
            )
        self.table.replace_dates(
            daily_price_sketches(ticks, checksum()).hint("rebalance", "trade_date")
        )

    def percentiles(self) -> DataFrame:
        """Return weekly and all-time percentiles per stock, using only the stored sketches."""
        return percentile_rollup(self.table.read())
