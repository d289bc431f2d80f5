"""Dashboard panels that join the live snapshot with batch results, which may be missing."""

from pyspark.sql import DataFrame

from tickwright.operators.live import kpis
from tickwright.operators.movers import TOP_MOVERS, top_movers
from tickwright.operators.ticks import join_watchlists


def watchlist_kpis(snapshot: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute KPIs per watchlist. Watchlists with no stocks in the snapshot get zeros."""
    kpi_df = kpis(join_watchlists(snapshot, watchlists), ["watchlist_id"])
    return (
        watchlists.select("watchlist_id")
        .distinct()
        .join(kpi_df, "watchlist_id", "left")
        .fillna(0)
    )


def symbol_cards(snapshot: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each live stock's price, z-score and trend, with its band range and signal."""
    live = snapshot.select("stock", "current_price", "z_score", "trend")
    return live.join(
        bands.select("stock", "lower_band", "upper_band", "signal"), "stock", "left"
    )


def forecast_panel(snapshot: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return each live stock's price, with its predicted next price and fit metrics."""
    live = snapshot.select("stock", "current_price")
    return live.join(
        forecasts.select("stock", "predicted_next", "r2", "rmse"), "stock", "left"
    )


def mover_cards(
    snapshot: DataFrame, bands: DataFrame, forecasts: DataFrame, k: int = TOP_MOVERS
) -> DataFrame:
    """Return the top `k` movers, each with its band signal and predicted next price."""
    cards = (
        snapshot.select("stock", "current_price", "momentum", "z_score", "trend")
        .join(bands.select("stock", "signal"), "stock", "left")
        .join(forecasts.select("stock", "predicted_next"), "stock", "left")
    )
    return top_movers(cards, k).select("mover_rank", *cards.columns)
