"""Rankings of stocks by momentum, daily change and volatility."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions import signals
from tickwright.functions.numeric import round_half_up
from tickwright.functions.order import first_by, last_by
from tickwright.functions.times import trade_date
from tickwright.operators.summaries import running_stats
from tickwright.operators.ticks import MIN_TREND_TICKS, join_watchlists
from tickwright.plans.ranking import descending_rank, top_k
from tickwright.plans.scratch import materialize

TOP_MOVERS = 3


def top_movers(
    snapshot: DataFrame, k: int = TOP_MOVERS, absolute: bool = True
) -> DataFrame:
    """Return the top `k` snapshot rows by absolute momentum, or by signed momentum if `absolute` is False."""
    order = _momentum_order(absolute)
    ranked = F.sort_array(
        F.collect_list(F.struct(*order, F.struct("*").alias("mover")))
    )
    top = snapshot.orderBy(*order).limit(k).agg(ranked.alias("ranked"))
    return top.select(F.posexplode("ranked.mover")).selectExpr(
        "col.*", "pos + 1 AS mover_rank"
    )


def watchlist_top_movers(
    snapshot: DataFrame,
    watchlists: DataFrame,
    k: int = TOP_MOVERS,
    absolute: bool = True,
) -> DataFrame:
    """Return the top `k` movers within each watchlist, ranked as in `top_movers`."""
    return top_k(
        join_watchlists(snapshot, watchlists),
        ["watchlist_id"],
        _momentum_order(absolute),
        k,
        rank="mover_rank",
    )


def daily_top_movers(
    ticks: DataFrame, k: int = TOP_MOVERS, min_ticks: int = MIN_TREND_TICKS
) -> DataFrame:
    """Return the top `k` gainers and losers per UTC date, by percent change from first to last price."""
    daily_changes = (
        ticks.groupBy(trade_date().alias("trade_date"), "stock")
        .agg(
            round_half_up(first_by("price")).alias("first_price"),
            round_half_up(last_by("price")).alias("last_price"),
            F.count("*").alias("ticks"),
        )
        .withColumn("pct_change", signals.pct_change("first_price", "last_price"))
        .filter(f"ticks >= {min_ticks} AND pct_change != 0")
        .withColumn("side", F.expr("if(pct_change > 0, 'GAINER', 'LOSER')"))
    )
    ranked = top_k(
        daily_changes,
        ["trade_date", "side"],
        [F.abs("pct_change").desc(), "stock"],
        k,
        "mover_rank",
    )
    return ranked.select(
        "trade_date",
        "side",
        "mover_rank",
        "stock",
        "first_price",
        "last_price",
        "pct_change",
    )


def volatility_ranking(ticks: DataFrame) -> DataFrame:
    """Rank stocks by coefficient of variation per date, and add each stock's rank on its previous trading date."""
    daily = running_stats(ticks, [trade_date().alias("trade_date"), "stock"]).select(
        "trade_date",
        "stock",
        signals.coeff_variation("volatility", "avg_price").alias("cv"),
    )
    previous_rank = F.lag("cv_rank").over(
        Window.partitionBy("stock").orderBy("trade_date")
    )
    ranked = descending_rank(materialize(daily), ["trade_date"], "cv", "cv_rank")
    return ranked.select(
        "trade_date", "stock", "cv", "cv_rank", previous_rank.alias("previous_rank")
    )


def _momentum_order(absolute: bool) -> list[Column]:
    return [F.negative(F.abs("momentum") if absolute else "momentum"), F.col("stock")]
