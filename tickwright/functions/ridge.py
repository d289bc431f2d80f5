"""Closed-form ridge regression of price on tick position, computed from line moments.

The fit matches MLlib's `LinearRegression` with an L2 penalty and standardised inputs. It uses only
column expressions, so one aggregation trains the models for all stocks. Functions take the name of a
line moments column (see `functions.moments`); positions run from 0 to n - 1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions import moments
from tickwright.functions.numeric import ColumnOrName, as_column

L2_PENALTY = 0.01


def slope(moments_col: str, penalty: Column | float = L2_PENALTY) -> Column:
    """Return the L2-regularised least-squares slope, or 0 for constant prices."""
    std = F.expr(f"sqrt({moments_col}.m2 / {moments_col}.n)")
    ols_slope = F.expr(f"{moments_col}.cxy / {_position_m2_sql(moments_col)}")
    return F.when(std > 0, ols_slope * std / (std + penalty)).otherwise(0.0)


def extrapolate(
    moments_col: str, fitted_slope: ColumnOrName, steps: Column | int
) -> Column:
    """Predict the price `steps` ticks after the last training tick."""
    return moments.mean(moments_col) + as_column(fitted_slope) * (
        F.expr(f"({moments_col}.n - 1) / 2") + steps
    )


def intercept(moments_col: str, fitted_slope: ColumnOrName) -> Column:
    """Return the fitted value at the first tick."""
    return moments.mean(moments_col) - as_column(fitted_slope) * F.expr(
        f"({moments_col}.n - 1) / 2"
    )


def mse(moments_col: str, fitted_slope: str) -> Column:
    """Return the mean squared error of a line with the given slope through the mean price."""
    explained_ss = f"{fitted_slope} * (2 * {moments_col}.cxy - {fitted_slope} * {_position_m2_sql(moments_col)})"
    return F.expr(f"greatest({moments_col}.m2 - {explained_ss}, 0) / {moments_col}.n")


def r2(moments_col: str, fitted_slope: str) -> Column:
    """Return the coefficient of determination (R-squared), or null for constant prices."""
    return 1 - F.try_divide(
        mse(moments_col, fitted_slope), F.expr(f"{moments_col}.m2 / {moments_col}.n")
    )


def trend_correlation(moments_col: str) -> Column:
    """Return the Pearson correlation between price and tick position, or 0 for constant prices."""
    return F.expr(
        f"coalesce(try_divide({moments_col}.cxy, sqrt({moments_col}.m2 * {_position_m2_sql(moments_col)})), 0)"
    )


def _position_m2_sql(moments_col: str) -> str:
    return f"({moments_col}.n * (power({moments_col}.n, 2) - 1) / 12)"
