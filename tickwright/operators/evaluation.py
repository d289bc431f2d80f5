"""Out-of-sample evaluation of linear forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions import moments, ridge
from tickwright.functions.numeric import MILLIONTHS, millionths, round_half_up
from tickwright.functions.order import TICK_ORDER
from tickwright.functions.times import HISTORY_STEP_MICROS
from tickwright.operators.forecast import HORIZON, predict
from tickwright.operators.ticks import MIN_FORECAST_TICKS, with_tick_index
from tickwright.plans import measures
from tickwright.plans.joins import lookup_join
from tickwright.plans.ranking import top_k
from tickwright.plans.series import Series

PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0)
ERROR_PLACES = 6


def backtest(
    ticks: DataFrame,
    penalty: float = ridge.L2_PENALTY,
    min_ticks: int = MIN_FORECAST_TICKS,
) -> DataFrame:
    """Compute walk-forward forecast errors per stock, refitting the linear model before every tick.

    `naive_mae` is the baseline error from predicting the previous price. Each fit is computed in closed
    form from running moments, so all refits take a single ordered pass.
    """

    def add_position_and_lag(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "position": F.row_number().over(window),
                "previous_price": F.lag("price").over(window),
            }
        )

    fitted = (
        Series.of(ticks)
        .sliding(add_position_and_lag, before=1)
        .scan(before={"line": measures.price_moments("price", "position")})
    )
    error = F.col("price") - ridge.extrapolate("line", ridge.slope("line", penalty), 1)
    naive_error = F.abs(millionths("price") - millionths("previous_price"))
    metrics = {
        "mae": F.expr("avg(abs(error))"),
        "rmse": F.expr("sqrt(avg(error * error))"),
        "naive_mae": F.sum(naive_error) / (F.count("*") * MILLIONTHS),
    }
    return (
        fitted.rows.filter(f"line.n >= {min_ticks}")
        .withColumn("error", error)
        .groupBy("stock")
        .agg(
            F.count("*").alias("forecast_count"),
            *(
                round_half_up(value, ERROR_PLACES).alias(name)
                for name, value in metrics.items()
            ),
        )
    )


def penalty_search(
    ticks: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    train_percent: int = 80,
    min_ticks: int = 20,
) -> DataFrame:
    """Grid-search L2 penalties on a holdout of each stock's most recent ticks and flag the lowest RMSE.

    Ties go to the smallest penalty. Training and holdout moments are computed once and reused for every penalty.
    """
    is_training = F.expr(f"tick_index < size * {train_percent} div 100")
    price = F.col("price")
    split_moments = (
        with_tick_index(ticks, size="size")
        .filter(f"size >= {min_ticks}")
        .groupBy("stock")
        .agg(
            moments.of(F.when(is_training, price), "tick_index").alias("train"),
            moments.of(F.when(~is_training, price), "tick_index").alias("holdout"),
        )
    )
    bias = moments.mean("holdout") - ridge.extrapolate(
        "train", "slope", F.expr("(holdout.n + 1) / 2")
    )
    rank_window = Window.partitionBy("stock").orderBy("holdout_rmse", "penalty")
    return (
        split_moments.withColumn(
            "penalty", F.explode(F.lit([float(penalty) for penalty in penalties]))
        )
        .withColumn("slope", ridge.slope("train", F.col("penalty")))
        .select(
            "stock",
            "penalty",
            F.col("train.n").alias("train_ticks"),
            round_half_up(F.sqrt(ridge.mse("holdout", "slope") + bias * bias)).alias(
                "holdout_rmse"
            ),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def score_models(
    models: DataFrame, later_ticks: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Compare predictions from `fit_lines` models with the actual prices of each stock's next `horizon` ticks.

    History timestamps are rounded, so a tick counts as new only if it would round to a time after `last_ts`.
    """
    unseen_ticks = lookup_join(later_ticks, models, ["stock"]).filter(
        f"unix_micros(ts) - unix_micros(last_ts) >= {HISTORY_STEP_MICROS // 2}"
    )
    return top_k(unseen_ticks, ["stock"], TICK_ORDER, horizon, rank="step").select(
        "stock",
        "step",
        "seq",
        predict(F.col("step")).alias("predicted_price"),
        F.col("price").alias("actual_price"),
    )
