"""Price bands and regression lines that are robust to outliers such as spikes and bad prints.

Neither has a closed form. In both, Spark aggregates each stock into a bounded number of cells, a NumPy
kernel iterates on those, and only stocks that have not yet converged are read again.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickwright.functions.signals import BAND_NUM_STD
from tickwright.operators import kernels
from tickwright.operators.bands import BAND_TOLERANCE
from tickwright.operators.ticks import MIN_FORECAST_TICKS, with_tick_index
from tickwright.plans import measures, sizing
from tickwright.plans.joins import lookup_join
from tickwright.plans.ranking import top_k
from tickwright.plans.scratch import materialize
from tickwright.plans.series import Series

CLIP_DEVIATIONS = 3.0

# Number of price levels in each tail of a stock's distribution that get their own cell.
TAIL_LEVELS = 1000

# Initial grid of the robust fit: tick index segments, and residual bins per doubling in magnitude.
LINE_RUNS = 32
BANDS_PER_DOUBLING = 2

# Resolution of each grid relative to the initial one. The finest grid is rebuilt around each new line.
GRID_FINENESS = (1, 2, 4, *[8] * 13)

# Absolute tolerance: smaller errors are numerical noise, for which a relative bound is meaningless.
ERROR_TOLERANCE = 1e-7

_CLIPPED_SCHEMA = """
    stock string, settled boolean, removals bigint, kept bigint, mean double, std double, low double, high double
"""
_FITTED_SCHEMA = "stock string, intercept double, slope double, least_mae double"


def clipped_bands(
    ticks: DataFrame,
    clip_num_std: float = CLIP_DEVIATIONS,
    k: float = BAND_NUM_STD,
    end_levels: int = TAIL_LEVELS,
) -> DataFrame:
    """Compute price bands after removing outliers by iterative sigma clipping.

    Each iteration removes every price more than `clip_num_std` sample standard deviations from the mean of the
    remaining prices, until no outliers are left; the column `rounds` counts the iterations that removed any.
    The ticks are read once, into a count per stock and price level, and all iterations use those counts.
    """

    def sigma_clip(cells: pa.Table) -> pa.Table:
        return kernels.sigma_clip_cells(cells, clip_num_std, BAND_TOLERANCE)

    levels = materialize(ticks.groupBy("stock", "price").agg(F.count("*").alias("n")))
    results, remaining = [], levels
    while True:
        results.append(
            materialize(
                _group_by_stock(_price_cells(remaining, end_levels)).applyInArrow(
                    sigma_clip, _CLIPPED_SCHEMA
                )
            )
        )
        unconverged = results[-1].filter("NOT settled").select("stock", "low", "high")
        if unconverged.isEmpty():
            break
        within_bounds = lookup_join(remaining, unconverged, ["stock"]).filter(
            "price BETWEEN low AND high"
        )
        remaining = materialize(within_bounds.select(levels.columns))

    all_results = reduce(DataFrame.union, results)
    round_counts = all_results.groupBy("stock").agg(
        F.sum("removals").cast("int").alias("rounds")
    )
    return (
        all_results.filter("settled")
        .join(round_counts, "stock")
        .join(levels.groupBy("stock").agg(F.sum("n").alias("ticks")), "stock")
        .selectExpr(
            "stock",
            "kept AS kept_ticks",
            "ticks - kept AS removed_ticks",
            "rounds",
            f"mean - {k}D * std AS lower_band",
            "mean AS middle_band",
            f"mean + {k}D * std AS upper_band",
        )
    )


def fit_robust_lines(
    ticks: DataFrame, gap: float = 0.008, min_ticks: int = MIN_FORECAST_TICKS
) -> DataFrame:
    """Regress price on tick index for each stock, approximately minimizing mean absolute error (`mae`).

    Ticks are binned into cells by position and by residual from the current line, and the line is
    refitted on the cell centroids. Binning can only underestimate error, so the best fit on the cells is a lower
    bound for any line on the ticks (Park and Klabjan 2016). A stock has converged once its error over all
    ticks is within a relative `gap` of that bound; the others repeat on a finer grid. Stocks that have not
    converged after the last grid fall back to a search over all their ticks, without binning.
    """

    def fit_line(cells: pa.Table) -> pa.Table:
        return kernels.fit_lad_line(cells, gap / 16, ERROR_TOLERANCE)

    indexed = with_tick_index(ticks, size="data_points").filter(
        f"data_points >= {max(min_ticks, 2)}"
    )
    points = materialize(
        indexed.selectExpr("stock", "data_points", "tick_index AS x", "price AS y")
    )
    lines = points.groupBy("stock").agg(
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
    )
    residual = F.expr("y - intercept - slope * x")
    within_tolerance = f"mae <= least_mae * {1 + gap}D + {5 * ERROR_TOLERANCE}D"
    results = []
    for resolution in GRID_FINENESS:
        num_segments = LINE_RUNS * resolution
        residual_bin = F.ceil(
            F.log2(F.abs(residual) / ERROR_TOLERANCE + 1)
            * (BANDS_PER_DOUBLING * resolution)
        )
        cells = (
            lookup_join(points, lines, ["stock"])
            .groupBy(
                "stock",
                F.expr(f"x * {num_segments} div data_points"),
                F.signum(residual) * residual_bin,
            )
            .agg(F.count("*").alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"))
        )
        fitted = _group_by_stock(cells.select("stock", "n", "x", "y")).applyInArrow(
            fit_line, _FITTED_SCHEMA
        )
        has_converged = f"{within_tolerance} OR data_points <= {num_segments}"
        scored = materialize(
            lookup_join(points, fitted, ["stock"])
            .groupBy("stock", "data_points", "intercept", "slope", "least_mae")
            .agg(F.avg(F.abs(residual)).alias("mae"))
        )
        results.append(scored.filter(has_converged))
        unconverged = scored.filter(~F.expr(has_converged))
        if unconverged.isEmpty():
            break
        lines = unconverged.select("stock", "intercept", "slope")
        points = materialize(
            lookup_join(points, lines.select("stock"), ["stock"], "left_semi")
        )
    else:
        results += (
            lines.select(scored.columns)
            for lines in _search_lad_lines(points, within_tolerance)
        )
    final_lines = reduce(DataFrame.union, results).drop("least_mae")
    return final_lines.withColumn(
        "predicted_next", F.expr("intercept + slope * data_points")
    )


def _search_lad_lines(points: DataFrame, within_tolerance: str) -> Iterator[DataFrame]:
    """Run the `kernels.fit_lad_line` search with Spark aggregates, yielding each iteration's converged stocks.

    The optimal slope is bracketed by a falling and a rising tangent, and every iteration narrows the bracket. A stock
    has converged when its error is `within_tolerance` of the lower bound, or when the tangents intersect at an
    endpoint of the bracket, which makes that endpoint the optimal slope.
    """
    falling, rising = (
        _tangents(
            points.withColumns(
                {"slope": F.lit(sign * float("inf")), "residual": -sign * F.col("x")}
            )
        )
        for sign in (-1, 1)
    )
    brackets = falling.selectExpr("stock", "tangent AS falling")
    brackets = brackets.join(rising.selectExpr("stock", "tangent AS rising"), "stock")
    intersection = F.expr(
        "(falling.level - rising.level) / (rising.rate - falling.rate)"
    )
    has_converged = F.expr(
        f"{within_tolerance} OR slope <= falling.slope OR slope >= rising.slope"
    )
    while True:
        candidates = materialize(brackets.withColumn("slope", intersection))
        with_slope = lookup_join(
            points.drop("slope", "residual"),
            candidates.select("stock", "slope"),
            ["stock"],
        )
        points = materialize(with_slope.withColumn("residual", F.expr("y - slope * x")))
        tangents = materialize(_tangents(points))
        errors = (
            lookup_join(points, tangents.select("stock", "intercept"), ["stock"])
            .groupBy("stock", "data_points")
            .agg(F.expr("avg(abs(residual - intercept)) AS mae"))
        )
        lower_bounds = candidates.withColumn(
            "least_mae", F.expr("greatest(falling.level + falling.rate * slope, 0D)")
        )
        scored = materialize(lower_bounds.join(tangents, "stock").join(errors, "stock"))
        yield scored.filter(has_converged)
        brackets = scored.filter(~has_converged).selectExpr(
            "stock",
            "if(tangent.rate < 0, tangent, falling) AS falling",
            "if(tangent.rate < 0, rising, tangent) AS rising",
        )
        if brackets.isEmpty():
            return


def _tangents(points: DataFrame) -> DataFrame:
    """Compute each stock's `intercept` (median `residual`) and the `tangent` to its minimum error at its `slope`.

    The tangent is a lower bound: no line of any slope s has an error below `level + rate * s`.
    """
    aggregates = F.count("*").alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y")
    histogram = materialize(
        points.groupBy("stock", "data_points", "slope", "residual").agg(*aggregates)
    )
    ranked = (
        Series.of(histogram, order=("residual",))
        .scan(running={"reached": measures.total("n")})
        .rows
    )
    # Points above the median have weight +1 and those below -1. Points at the median balance the sum to zero.
    weighted = ranked.withColumn(
        "pull",
        F.expr("least(greatest(2 * reached - data_points - n, -n), n) / data_points"),
    )
    return weighted.groupBy("stock").agg(
        F.expr("min(residual) FILTER (WHERE 2 * reached >= data_points) AS intercept"),
        F.expr(
            "struct(min(slope) AS slope, sum(pull * y) AS level, -sum(pull * x) AS rate) AS tangent"
        ),
    )


def _price_cells(levels: DataFrame, end_levels: int) -> DataFrame:
    """Build a cell for each of a stock's lowest and highest `end_levels` prices, and one for all prices between.

    Clipping only removes prices from the tails, so this suffices until it reaches the middle cell.
    """
    lower_cutoffs, upper_cutoffs = (
        top_k(levels, ["stock"], [order("price")], end_levels)
        .filter(f"rank = {end_levels}")
        .select("stock", "price")
        for order in (F.asc, F.desc)
    )
    bounds = (
        lower_cutoffs.toDF("stock", "floor")
        .join(upper_cutoffs.toDF("stock", "ceiling"), "stock")
        .filter("floor < ceiling")
    )
    with_bounds = lookup_join(levels, bounds, ["stock"], "left")
    is_middle = F.expr("coalesce(floor < price AND price < ceiling, false)")
    tail_cells = with_bounds.filter(~is_middle).selectExpr(
        "stock", "n", "price AS mean", "0D AS m2", "price AS low", "price AS high"
    )
    middle_levels = with_bounds.filter(is_middle).select(levels.columns)
    means = middle_levels.groupBy("stock").agg(
        F.expr("sum(n * price) / sum(n) AS mean")
    )
    middle_cells = (
        lookup_join(middle_levels, means, ["stock"])
        .groupBy("stock", "mean")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(n * power(price - mean, 2)) AS m2"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    return tail_cells.unionByName(middle_cells)


def _group_by_stock(cells: DataFrame) -> GroupedData:
    """Group cells by stock across all shuffle partitions, since Spark cannot estimate the Python UDF's cost."""
    return cells.repartition(
        sizing.shuffle_partitions(cells.sparkSession), "stock"
    ).groupBy("stock")
