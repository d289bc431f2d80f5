"""Queries whose result SQL cannot state, against brute force, round trips and held-out accuracy."""

import json
from decimal import ROUND_HALF_UP, Decimal
from math import ceil, floor

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    collect_by_stock,
    read_ordered_ticks,
    create_ticks_from_prices,
    to_pandas,
    collect_sorted_tuples,
)
from tickwright.functions.times import HOUR
from tickwright.operators.learning import (
    cluster_profiles,
    move_examples,
    next_move_holdout,
    stock_profiles,
)
from tickwright.operators.peers import correlated_peers
from tickwright.operators.robust import clipped_bands, fit_robust_lines
from tickwright.operators.sketches import active_stocks, heavy_hitter_stocks
from tickwright.queries import correlations, feed, forecasts, statistics

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
ROUNDING_TOLERANCE = 0.51e-4


@pytest.fixture(params=["small_tables", "awkward_tables"])
def data_dir(request):
    """Ordinary tables, and awkward ones on the paths for large data."""
    if request.param == "awkward_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def read_prices_by_stock(data_dir, at_least=1):
    groups = read_ordered_ticks(data_dir).groupby("stock").price
    return {
        stock: prices.to_numpy() for stock, prices in groups if len(prices) >= at_least
    }


def compute_optimal_mae(prices):
    """Some best line passes through a tick, and its slope is a weighted median of the slopes from there."""
    x, best = np.arange(len(prices)), np.inf
    for anchor in x:
        run = np.delete(x - anchor, anchor)
        rise = np.delete(prices - prices[anchor], anchor)
        order = np.argsort(rise / run)
        weight = np.cumsum(np.abs(run[order]))
        slope = (rise / run)[order][np.searchsorted(weight, weight[-1] / 2)]
        best = min(best, np.abs(rise - slope * run).sum() / len(prices))
    return best


def assert_near_optimal_error(lines, prices):
    assert lines.keys() == prices.keys()
    for stock, y in prices.items():
        line = lines[stock]
        fitted = line.intercept + line.slope * np.arange(len(y) + 1)
        assert (line.data_points, line.predicted_next) == (
            len(y),
            pytest.approx(fitted[-1]),
        )
        assert line.mae == pytest.approx(np.abs(y - fitted[:-1]).mean(), abs=1e-9)
        assert line.mae <= 1.01 * compute_optimal_mae(y) + 1e-6


def compute_peer_recall(peers, series):
    """Checks that reported correlations are true and ranked, and returns the share of true peers found."""
    truth = series.corr().mask(np.eye(series.shape[1], dtype=bool))
    assert set(peers.stock) == set(series.columns)
    found = 0
    for stock, rows in peers.sort_values(
        ["correlation", "peer"], ascending=[False, True]
    ).groupby("stock"):
        actual = truth[stock][rows.peer].to_numpy()
        assert rows.correlation.to_numpy() == pytest.approx(
            actual, abs=ROUNDING_TOLERANCE
        )
        assert rows.peer_rank.tolist() == [1, 2, 3, 4, 5]
        found += (actual >= truth[stock].nlargest(5).min() - 1e-4).sum()
    return found / len(peers)


def test_published_messages_hold_the_ticks(spark, data_dir):
    ticks = read_ordered_ticks(data_dir).set_index("seq")
    published = feed.feed_publish(spark, data_dir).collect()
    assert sorted(row.seq for row in published) == sorted(ticks.index)
    for row, tick in zip(
        published, ticks.loc[[row.seq for row in published]].itertuples(), strict=True
    ):
        price = Decimal(repr(tick.price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        wanted = {
            "stock": tick.stock,
            "price": price,
            "timestamp": Decimal(tick.ts_us) / 10**6,
        }
        assert json.loads(row.message, parse_float=Decimal) == wanted
        assert (row.stock, row.price, row.ts_us) == (
            tick.stock,
            float(price),
            tick.ts_us,
        )


def test_descriptive_stats(spark, data_dir):
    described = collect_by_stock(statistics.descriptive_stats(spark, data_dir))
    prices = read_prices_by_stock(data_dir)
    assert described.keys() == prices.keys()
    for stock, y in prices.items():
        row, n, varies = described[stock], len(y), np.ptp(y) > 0
        z = (y - y.mean()) / y.std() if varies else None
        shape = (
            (y.std(ddof=1), (z**3).mean(), (z**4).mean() - 3) if varies else (0, 0, 0)
        )
        figures = [
            row[name]
            for name in "count mean min max price_range std skewness kurtosis".split()
        ]
        assert figures == pytest.approx(
            [n, y.mean(), y.min(), y.max(), np.ptp(y), *shape], abs=ROUNDING_TOLERANCE
        )
        assert row.cv == pytest.approx(
            100 * row.std / row.mean if row.mean > 0 else 0, abs=ROUNDING_TOLERANCE
        )
        for name, p in PERCENTILES.items():
            assert row[name] in np.sort(y)[max(ceil(p * n) - 2, 0) : ceil(p * n) + 1]


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_rolled_up_percentiles_are_within_two_percent_of_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ticks = read_ordered_ticks(data_dir)
    weeks = (
        pd.to_datetime(ticks.trade_date)
        .dt.to_period("W")
        .dt.start_time.dt.strftime("%Y-%m-%d")
    )
    periods = pd.concat(
        [ticks.assign(period=weeks), ticks.assign(period="ALL")]
    ).groupby(["stock", "period"])
    rows = statistics.percentile_rollup(spark, data_dir).collect()
    assert len(rows) == periods.ngroups
    for row in rows:
        y = np.sort(periods.get_group((row.stock, row.period)).price)
        n = len(y)
        assert row.tick_count == n
        for name, p in PERCENTILES.items():
            assert (
                y[max(floor((p - 0.02) * n), 1) - 1]
                <= row[name]
                <= y[min(ceil((p + 0.02) * n), n - 1)]
            )


def test_sketches_count_a_small_market_exactly(spark, data_dir):
    ticks = read_ordered_ticks(data_dir)
    grains = {
        "HOUR": ticks.ts_us // 3_600_000_000,
        "DAY": ticks.ts_us // 86_400_000_000,
        "ALL": ticks.ts_us * 0,
    }
    assert collect_sorted_tuples(
        statistics.active_stocks_estimate(spark, data_dir)
    ) == sorted(
        (grain, bucket, len(stocks), stocks.nunique())
        for grain, buckets in grains.items()
        for bucket, stocks in ticks.stock.groupby(buckets)
    )
    counts = ticks.groupby(["trade_date", "stock"]).size()
    day_ticks = counts.groupby("trade_date").transform("sum")
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            statistics.busiest_stocks_estimate(spark, data_dir)
        )
    }
    assert set(counts[counts >= 0.01 * day_ticks].index) <= reported.keys()
    assert reported.keys() <= set(counts[counts >= 0.008 * day_ticks].index)
    assert all(
        figures == (day_ticks[key], counts[key]) for key, figures in reported.items()
    )


def test_sketches_stay_accurate_for_more_stocks_than_they_can_hold(spark):
    stock = "CASE WHEN id % 100 = 0 THEN 'ENOUGH' WHEN id % 130 = 1 THEN 'TOO FEW' ELSE string(id) END AS stock"
    ticks = spark.range(130_000).selectExpr(stock, "timestamp_seconds(id % 7200) AS ts")
    estimates = collect_sorted_tuples(
        active_stocks(ticks), "grain", "time_bucket", "active_stocks"
    )
    assert estimates[0] == ("ALL", 0, pytest.approx(127_702, rel=0.05))
    repeated = ticks.union(ticks).repartition(3)
    assert (
        collect_sorted_tuples(
            active_stocks(repeated), "grain", "time_bucket", "active_stocks"
        )
        == estimates
    )
    assert collect_sorted_tuples(
        heavy_hitter_stocks(ticks), "stock", "estimated_ticks"
    ) == [("ENOUGH", pytest.approx(1_300, abs=130))]


def test_peers(spark, data_dir):
    ticks = read_ordered_ticks(data_dir)
    hourly = ticks.pivot_table("price", ticks.ts_us // 3_600_000_000, "stock")
    series = hourly.loc[
        :, (hourly.count() * 2 >= len(hourly)) & (hourly.max() - hourly.min() >= 1e-9)
    ]
    assert (
        compute_peer_recall(
            to_pandas(correlations.correlated_peers_estimate(spark, data_dir)),
            series.ffill().bfill(),
        )
        == 1
    )


def test_peers_are_found_among_many_blocks(spark):
    walks = pd.DataFrame(
        100 + np.random.default_rng(2).normal(size=(60, 1_000)).cumsum(axis=0)
    ).rename(columns=str)
    peers = correlated_peers(
        create_ticks_from_prices(spark, walks.to_dict("list"), step=HOUR),
        block_stocks=32,
    )
    assert compute_peer_recall(to_pandas(peers), walks) > 0.9


def test_robust_lines(spark, data_dir):
    assert_near_optimal_error(
        collect_by_stock(forecasts.robust_price_line(spark, data_dir)),
        read_prices_by_stock(data_dir, 10),
    )


def test_robust_lines_on_hard_series(spark):
    noise = np.random.default_rng(4)
    x = np.arange(900)
    prices = {
        "bad print on a line": np.where(x == 899, 1e7, 50 + 0.01 * x),
        "two levels": np.where(x % 2, 1.0, 2.0),
        "step": np.where(x < 450, 10.0, 1000.0),
        "heavy tails": noise.standard_cauchy(900),
        "tiny noise and a spike": np.where(x == 0, 9.0, 0.5)
        + noise.normal(size=900) * 1e-4,
        "short": np.array([5.0] * 9 + [500.0]),
    }
    assert_near_optimal_error(
        collect_by_stock(fit_robust_lines(create_ticks_from_prices(spark, prices))),
        prices,
    )


def test_lines_that_no_grid_proves_still_reach_the_gap(spark, monkeypatch):
    for name, coarse in {
        "GRID_FINENESS": (1,),
        "LINE_RUNS": 2,
        "BANDS_PER_DOUBLING": 0,
    }.items():
        monkeypatch.setattr(f"tickwright.operators.robust.{name}", coarse)
    x = np.arange(60)
    prices = {
        "heavy tails": np.random.default_rng(4).standard_cauchy(61),
        "ties and a spike": np.where(x == 50, 1e7, np.where(x % 5, 1.0, 9.0)),
        "bad print on a line": np.where(x == 59, 1e7, 50 + 0.01 * x),
    }
    lines = collect_by_stock(
        fit_robust_lines(create_ticks_from_prices(spark, prices), gap=1e-6)
    )
    assert_near_optimal_error(lines, prices)
    assert all(
        lines[stock].mae <= compute_optimal_mae(y) * (1 + 1e-6) + 1e-6
        for stock, y in prices.items()
    )


def test_a_tighter_gap_is_reached_on_finer_grids(spark):
    y = np.random.default_rng(8).standard_cauchy(1_500)
    assert (
        fit_robust_lines(create_ticks_from_prices(spark, {"A": y}), gap=1e-6)
        .first()
        .mae
        <= compute_optimal_mae(y) * (1 + 1e-6) + 1e-6
    )


def test_clipping_that_eats_far_into_a_hot_stock(spark, as_if_large):
    y = np.concatenate([np.linspace(0, 1, 300), 2 * 1.5 ** np.arange(30)])
    kept, steps = y, 0
    while not (near := np.abs(kept - kept.mean()) <= 3 * kept.std(ddof=1) + 1e-6).all():
        kept, steps = kept[near], steps + 1
    bands = clipped_bands(create_ticks_from_prices(spark, {"A": y}), end_levels=10)
    (row,) = collect_sorted_tuples(
        bands, "kept_ticks", "removed_ticks", "rounds", "upper_band"
    )
    assert row == (
        len(kept),
        len(y) - len(kept),
        steps,
        pytest.approx(kept.mean() + 2 * kept.std(ddof=1)),
    )


def test_lagged_change_model(spark, data_dir):
    models = collect_by_stock(forecasts.lagged_change_model(spark, data_dir))
    prices = read_prices_by_stock(data_dir, 14)
    assert models.keys() == prices.keys()
    for stock, y in prices.items():
        examples = np.lib.stride_tricks.sliding_window_view(np.diff(y), 4)[:, ::-1]
        target = examples[:, 0]
        lagged = examples[:, 1:]
        n = len(examples)
        weights = np.linalg.solve(
            lagged.T @ lagged / n + 0.01 * np.eye(3), lagged.T @ target / n
        )
        wanted = (n, *weights, y[-1] + weights @ examples[-1, :3])
        assert models[stock][1:] == pytest.approx(wanted, abs=ROUNDING_TOLERANCE)


def read_train_test_labels(data_dir):
    """The outcomes of the training examples, and those of the test examples by `seq`."""
    ticks = read_ordered_ticks(data_dir).set_index("seq")
    following = ticks.groupby("stock").shift(-1)
    went_up = (following.price > ticks.price)[
        (ticks.groupby("stock").cumcount() >= 19) & following.price.notna()
    ]
    first_day = np.unique(ticks.ts_us // 86_400_000_000)[-2] * 86_400_000_000
    return went_up[following.ts_us < first_day], went_up[ticks.ts_us >= first_day]


def test_the_classifier_beats_the_base_rate_on_held_out_days(spark, medium_tables):
    training, held_out = read_train_test_labels(medium_tables)
    scored = to_pandas(forecasts.next_move_classifier(spark, medium_tables)).set_index(
        "seq"
    )
    assert scored.went_up.to_dict() == held_out.to_dict()
    assert scored.p_up.between(0, 1, inclusive="neither").all()

    def log_loss(p_up):
        return -np.log(np.where(scored.went_up, p_up, 1 - p_up)).mean()

    assert log_loss(scored.p_up) < 0.995 * log_loss(training.mean())


def test_the_classifier_without_training_examples_or_with_one_outcome(
    spark, awkward_tables, as_if_large
):
    training, held_out = read_train_test_labels(awkward_tables)
    assert training.empty
    scored = collect_sorted_tuples(
        forecasts.next_move_classifier(spark, awkward_tables), "seq", "went_up", "p_up"
    )
    assert scored == sorted((seq, went_up, 0.5) for seq, went_up in held_out.items())
    never_up = collect_sorted_tuples(
        next_move_holdout(
            create_ticks_from_prices(spark, {"FLAT": [1] * 100}, step=HOUR)
        ),
        "p_up",
    )
    assert never_up and all(0 < p_up < 0.01 for (p_up,) in never_up)


def test_signals_use_no_later_tick(spark):
    past = list(np.random.default_rng(6).normal(size=30))
    rising, falling = (
        move_examples(create_ticks_from_prices(spark, {"A": past + [future] * 5}))
        for future in (99, -99)
    )
    assert collect_sorted_tuples(
        rising.where("seq < 30").drop("went_up")
    ) == collect_sorted_tuples(falling.where("seq < 30").drop("went_up"))


def test_profile_clusters(spark, data_dir):
    profiles = to_pandas(statistics.stock_profile_clusters(spark, data_dir)).set_index(
        "stock"
    )
    traits = profiles[["cv", "z_score", "drift"]]
    prices = read_prices_by_stock(data_dir, 10)
    assert set(profiles.index) == prices.keys()
    for stock, y in prices.items():
        mean = y.mean()
        std = y.std(ddof=1)
        wanted = (0, 0, 0)
        if np.ptp(y):
            wanted = (
                max(100 * std / mean, 0),
                (y[-1] - mean) / std,
                np.corrcoef(y, np.arange(len(y)))[0, 1],
            )
        assert tuple(traits.loc[stock]) == pytest.approx(wanted, abs=0.51e-6)

    scaled = (traits - traits.mean()) / traits.std()
    centres = scaled.groupby(profiles.cluster_id).mean()
    own = ((scaled - centres.loc[profiles.cluster_id].to_numpy()) ** 2).sum(axis=1)
    nearest = (
        ((scaled.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(centres.index) <= set(range(5))
    assert (own <= nearest + 1e-12).mean() >= 0.98
    assert own.sum() <= 0.6 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize("stocks", ["A", "ABC"])
def test_clusters_of_fewer_distinct_profiles_than_groups(spark, stocks):
    profiles = stock_profiles(
        create_ticks_from_prices(spark, dict.fromkeys(stocks, [1] * 10))
    )
    assert collect_sorted_tuples(cluster_profiles(profiles), "stock", "cluster_id") == [
        (stock, 0) for stock in stocks
    ]
