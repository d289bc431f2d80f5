"""Models trained across all stocks with MLlib."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions import moments, ridge
from tickwright.functions.numeric import safe_round
from tickwright.functions.order import last_by
from tickwright.functions.times import DAY, period
from tickwright.operators.forecast import line_moments
from tickwright.operators.ticks import MIN_FORECAST_TICKS, RECENT_TICKS
from tickwright.plans.scratch import materialize
from tickwright.plans.series import Series

TEST_DAYS = 2
PROFILE_GROUPS = 5
PROFILE_PLACES = 6

# Clip log-odds to this magnitude to bound the log loss of a confident but wrong prediction.
MAX_LOG_ODDS = 9.0

# Features are scale-invariant and bounded, so one model fits all stocks and a price spike
# cannot dominate it.
_MOVE_FEATURES = {
    "rose": "double(change_1 > 0)",
    "fell": "double(change_1 < 0)",
    "direction_2": "signum(change_2)",
    "direction_3": "signum(change_3)",
    "step_1": "tanh(zeroifnull(try_divide(change_1, typical_step)) / 2)",
    "step_2": "tanh(zeroifnull(try_divide(change_2, typical_step)) / 2)",
    "step_3": "tanh(zeroifnull(try_divide(change_3, typical_step)) / 2)",
    "momentum": "tanh(zeroifnull(try_divide(price - recent_mean, typical_step)) / 4)",
    "liveliness": "ln(moving_share + 0.02)",
}


def move_examples(ticks: DataFrame, window_size: int = RECENT_TICKS) -> DataFrame:
    """Build training examples with features, `next_ts` and the `went_up` label.

    A tick needs `window_size - 1` preceding ticks and one following tick to be included. Features use
    only the current and earlier ticks, which avoids look-ahead bias.
    """

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        price_window = window.rowsBetween(1 - window_size, Window.currentRow)
        change_window = window.rowsBetween(2 - window_size, Window.currentRow)
        return df.withColumn(
            "change_1", F.col("price") - F.lag("price").over(window)
        ).withColumns(
            {
                "change_2": F.lag("change_1", 1).over(window),
                "change_3": F.lag("change_1", 2).over(window),
                "typical_step": F.avg(F.abs("change_1")).over(change_window),
                "moving_share": F.avg(F.expr("double(change_1 != 0)")).over(
                    change_window
                ),
                "recent_mean": F.avg("price").over(price_window),
                "oldest_price": F.lag("price", window_size - 1).over(window),
                "went_up": F.lead("price").over(window) > F.col("price"),
                "next_ts": F.lead("ts").over(window),
            }
        )

    windowed = (
        Series.of(ticks)
        .sliding(add_window_columns, before=window_size - 1, after=1)
        .rows
    )
    features = (
        f"float(nanvl({formula}, 0)) AS {name}"
        for name, formula in _MOVE_FEATURES.items()
    )
    examples = windowed.filter("oldest_price IS NOT NULL AND next_ts IS NOT NULL")
    return examples.selectExpr("seq", "stock", "ts", "next_ts", "went_up", *features)


def train_move_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Train one logistic regression across all stocks to predict `went_up`. Return None for empty input."""
    if examples.isEmpty():
        return None
    assembled = VectorAssembler(
        inputCols=list(_MOVE_FEATURES), outputCol="features"
    ).transform(examples)
    labelled = assembled.withColumn("label", F.col("went_up").cast("double"))
    return LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=30, tol=1e-5
    ).fit(labelled)


def score_moves(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add `p_up`, the probability that the next price is higher. Defaults to 0.5 if `model` is None."""
    if model is None:
        return examples.withColumn("p_up", F.lit(0.5))
    weights = zip(_MOVE_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
    clipped_log_odds = F.least(
        F.greatest(log_odds, F.lit(-MAX_LOG_ODDS)), F.lit(MAX_LOG_ODDS)
    )
    return examples.withColumn("p_up", 1 / (1 + F.exp(-clipped_log_odds)))


def next_move_holdout(ticks: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Hold out and score the last `test_days` dates with ticks, training only on data available before them."""
    holdout_days = (
        ticks.select(period("ts", DAY).alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .take(test_days)
    )
    test_start = F.timestamp_seconds(
        F.lit(holdout_days[-1]["day"] * DAY if holdout_days else 0)
    )
    examples = materialize(move_examples(ticks))
    model = train_move_model(examples.filter(F.col("next_ts") < test_start))
    return score_moves(examples.filter(F.col("ts") >= test_start), model).select(
        "seq", "stock", "went_up", "p_up"
    )


def stock_profiles(ticks: DataFrame, min_ticks: int = MIN_FORECAST_TICKS) -> DataFrame:
    """Compute volatility (`cv`), current `z_score` and `drift` for each stock with at least `min_ticks` ticks."""
    mean = moments.mean("line")
    std = moments.sample_std("line")
    features: dict[str, Column] = {
        "cv": F.when(mean > 0, 100 * std / mean).otherwise(0.0),
        "z_score": F.when(std > 0, (F.col("last_price") - mean) / std).otherwise(0.0),
        "drift": ridge.trend_correlation("line"),
    }
    moments_df = line_moments(ticks, last_by("price").alias("last_price")).filter(
        f"line.n >= {min_ticks}"
    )
    return moments_df.select(
        "stock",
        *(
            safe_round(col, PROFILE_PLACES).alias(name)
            for name, col in features.items()
        ),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = PROFILE_GROUPS, seed: int = 0
) -> DataFrame:
    """Assign each profile a `cluster_id` using k-means on standardized features."""
    profiles = materialize(profiles)
    if profiles.count() < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    assembled = VectorAssembler(
        inputCols=profiles.drop("stock").columns, outputCol="traits"
    ).transform(profiles)
    scaled = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    ).fit(scaled)
    return model.transform(scaled).select(*profiles.columns, "cluster_id")
