"""Price forecasts from ridge regression on the tick index or on lagged price changes."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions import moments, ridge
from tickwright.functions.numeric import round_half_up
from tickwright.functions.order import TICK_ORDER, SortColumns
from tickwright.operators.ticks import MIN_FORECAST_TICKS, with_tick_index
from tickwright.plans.series import Series

HORIZON = 5
TRAINED = "trained"
INSUFFICIENT_DATA = "insufficient_data"
FORECAST_COLUMNS = (
    "predicted_next",
    "predictions",
    "r2",
    "rmse",
    "model_status",
    "data_points",
)


def line_moments(
    ticks: DataFrame, *extra_aggs: Column, order: SortColumns = TICK_ORDER
) -> DataFrame:
    """Aggregate each stock's price and tick index moments into a `line` column, along with any `extra_aggs`."""
    line = moments.of("price", position="tick_index").alias("line")
    return with_tick_index(ticks, order).groupBy("stock").agg(line, *extra_aggs)


def fit_lines(
    ticks: DataFrame,
    penalty: float = ridge.L2_PENALTY,
    min_ticks: int = MIN_FORECAST_TICKS,
) -> DataFrame:
    """Return the unrounded ridge model and last tick timestamp for each stock with at least `min_ticks` ticks."""
    return (
        line_moments(ticks, F.max("ts").alias("last_ts"))
        .filter(f"line.n >= {min_ticks}")
        .withColumn("slope", ridge.slope("line", penalty))
        .select(
            "stock",
            "slope",
            ridge.intercept("line", "slope").alias("intercept"),
            F.col("line.n").alias("data_points"),
            ridge.r2("line", "slope").alias("r2"),
            F.sqrt(ridge.mse("line", "slope")).alias("rmse"),
            moments.mean("line").alias("mean_price"),
            "last_ts",
        )
    )


def predict(steps: Column) -> Column:
    """Predict the price `steps` ticks after the last observed tick, given a row from `fit_lines`."""
    return round_half_up(
        F.col("mean_price") + F.col("slope") * (F.expr("(data_points - 1) / 2") + steps)
    )


def with_forecast(
    moments_df: DataFrame,
    horizon: int = HORIZON,
    penalty: float = ridge.L2_PENALTY,
    min_ticks: int = MIN_FORECAST_TICKS,
) -> DataFrame:
    """Add predictions and fit metrics to line moments. Stocks with too few ticks get zeros and no predictions."""
    has_enough_ticks = F.col("line.n") >= min_ticks
    steps = F.sequence(F.lit(1), F.lit(horizon))
    predictions = F.transform(
        steps, lambda step: round_half_up(ridge.extrapolate("line", "slope", step))
    )
    return (
        moments_df.withColumn("slope", ridge.slope("line", penalty))
        .withColumn(
            "predictions", F.when(has_enough_ticks, predictions).otherwise(F.array())
        )
        .withColumns(
            {
                "predicted_next": F.zeroifnull(F.get("predictions", 0)),
                "r2": F.when(
                    has_enough_ticks, round_half_up(ridge.r2("line", "slope"))
                ).otherwise(0.0),
                "rmse": F.when(
                    has_enough_ticks, round_half_up(F.sqrt(ridge.mse("line", "slope")))
                ).otherwise(0.0),
                "model_status": F.when(has_enough_ticks, TRAINED).otherwise(
                    INSUFFICIENT_DATA
                ),
                "data_points": F.col("line.n"),
            }
        )
        .drop("slope")
    )


def forecast(
    ticks: DataFrame,
    horizon: int = HORIZON,
    penalty: float = ridge.L2_PENALTY,
    min_ticks: int = MIN_FORECAST_TICKS,
    order: SortColumns = TICK_ORDER,
) -> DataFrame:
    """Fit a ridge regression of price on tick index for each stock and forecast `horizon` ticks ahead."""
    moments_df = line_moments(ticks, order=order)
    return with_forecast(moments_df, horizon, penalty, min_ticks).select(
        "stock", *FORECAST_COLUMNS
    )


def lagged_change_model(
    ticks: DataFrame,
    lags: int = 3,
    penalty: float = ridge.L2_PENALTY,
    min_examples: int = MIN_FORECAST_TICKS,
) -> DataFrame:
    """Forecast each stock's next price by ridge regression on its last `lags` price changes.

    A single aggregation builds the normal equations for every stock, which are then solved with column
    expressions. `weight_1` is the coefficient of the most recent change.
    """
    lag_indices = range(1, lags + 1)

    def add_lagged_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_prices = {
            f"price_{lag}": F.lag("price", lag).over(window) for lag in range(lags + 2)
        }
        is_last = F.lead("price").over(window).isNull()
        return df.withColumns({**lagged_prices, "is_last": is_last}).withColumns(
            {
                f"change_{lag}": F.expr(f"price_{lag} - price_{lag + 1}")
                for lag in range(lags + 1)
            }
        )

    def normal_equation_entry(i: int, j: int) -> Column:
        mean_product = (
            f"avg(change_{i} * change_{j}) FILTER (WHERE change_{lags} IS NOT NULL)"
        )
        return F.expr(f"{mean_product} + {penalty if i == j else 0}D AS a_{i}_{j}")

    equations = (
        Series.of(ticks)
        .sliding(add_lagged_changes, before=lags + 1, after=1)
        .rows.groupBy("stock")
        .agg(
            F.count(f"change_{lags}").alias("example_count"),
            F.expr("max(price) FILTER (WHERE is_last) AS last_price"),
            *(
                F.expr(f"max(change_{i - 1}) FILTER (WHERE is_last) AS latest_{i}")
                for i in lag_indices
            ),
            *(
                normal_equation_entry(i, j)
                for i in lag_indices
                for j in (0, *range(i, lags + 1))
            ),
        )
        .filter(f"example_count >= {min_examples}")
    )
    next_price = F.expr(
        " + ".join(["last_price", *(f"weight_{i} * latest_{i}" for i in lag_indices)])
    )
    return _solve_symmetric(equations, lags).select(
        "stock",
        "example_count",
        *(round_half_up(f"weight_{i}").alias(f"weight_{i}") for i in lag_indices),
        round_half_up(next_price).alias("predicted_next"),
    )


def _solve_symmetric(equations: DataFrame, size: int) -> DataFrame:
    """Solve for each `weight_i` by Gaussian elimination on the upper triangle `a_i_j` and right-hand side `a_i_0`."""
    for pivot in range(1, size):
        equations = equations.withColumns(
            {
                f"a_{i}_{j}": F.expr(
                    f"a_{i}_{j} - try_divide(a_{pivot}_{i}, a_{pivot}_{pivot}) * a_{pivot}_{j}"
                )
                for i in range(pivot + 1, size + 1)
                for j in (0, *range(i, size + 1))
            }
        )
    for i in range(size, 0, -1):
        numerator = " - ".join(
            [f"a_{i}_0", *(f"a_{i}_{j} * weight_{j}" for j in range(i + 1, size + 1))]
        )
        equations = equations.withColumn(
            f"weight_{i}", F.expr(f"try_divide({numerator}, a_{i}_{i})")
        )
    return equations
