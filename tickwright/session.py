"""SparkSession setup for the CLI. The library itself works with any session and time zone."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Applied unless set in the cluster configuration. Streaming state (one row per stock) can exceed the
# heap, so it is stored in RocksDB. Each task builds sketches for far more than 128 stocks, the default
# threshold at which Spark falls back to sort-based aggregation.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "tickwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and the shared folder come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    # Capturing the Python call site of every column expression dominates plan construction time.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    defaults = dict(DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
