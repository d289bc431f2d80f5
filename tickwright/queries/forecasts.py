"""Queries that forecast prices and evaluate the forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.jobs.models import ForecastModels
from tickwright.operators import evaluation, forecast, learning, robust
from tickwright.plans.scratch import create_scratch_folder
from tickwright.queries.inputs import feed_ticks, history_ticks


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's next five prices by ridge regression on the tick index, and include fit metrics."""
    step_columns = (
        F.get("predictions", index).alias(f"step_{index + 1}")
        for index in range(forecast.HORIZON)
    )
    forecasts = forecast.forecast(history_ticks(spark, data_dir))
    return forecasts.select(
        "stock",
        "model_status",
        "data_points",
        "predicted_next",
        *step_columns,
        "r2",
        "rmse",
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, refitting before every tick, against a naive last-price baseline."""
    return evaluation.backtest(history_ticks(spark, data_dir))


def forecast_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each stock's best ridge penalty by validation error on its most recent 20% of ticks."""
    return evaluation.penalty_search(history_ticks(spark, data_dir))


def forecast_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then score their predictions against subsequent prices from the topic."""
    models = ForecastModels(spark, create_scratch_folder(spark, "models"))
    models.train(history_ticks(spark, data_dir))
    return models.score(feed_ticks(spark, data_dir)).withColumnRenamed(
        "seq", "msg_offset"
    )


def robust_price_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations regression to each stock's prices, which is robust to outliers."""
    return robust.fit_robust_lines(history_ticks(spark, data_dir))


def lagged_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's next price from its last three price changes."""
    return forecast.lagged_change_model(history_ticks(spark, data_dir))


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next tick is higher on a two-day holdout, using one market-wide model."""
    return learning.next_move_holdout(history_ticks(spark, data_dir))
