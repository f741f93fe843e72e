"""Test the generic operators against brute-force reference implementations on random data."""

import random
import statistics
from datetime import date
from itertools import product

import numpy as np
import pytest

from flagfall.frames import literal_table
from flagfall.operators.fixed_effects import TwoWayFit
from flagfall.operators.graphs import shortest_paths, expected_rewards, hops_from_seeds
from flagfall.operators.medians import middle_values
from flagfall.operators.regression import fit_series
from flagfall.operators.trailing import with_trailing_sums
from flagfall.settings import Settings
from tests.compare import rows


@pytest.mark.parametrize("max_groups", [10, 10**9])
def test_middle_values_are_exact_with_or_without_broadcast(spark, max_groups):
    rng = random.Random(1)
    groups = {
        0: [rng.randrange(10**9) for _ in range(3000)],
        1: [0],
        2: [1, 10**15],
        3: [5] * 4,
        4: [-7, -1, 0, 9],
    }
    groups |= {
        key: [rng.randrange(95, 105) for _ in range(key)] for key in range(5, 10)
    }
    df = literal_table(
        spark,
        [(key, value, 2) for key in groups for value in groups[key]],
        "k int, v long, w int",
    )
    result_df = middle_values(df, ["k"], "v", max_groups, sums=["w"])
    assert rows(result_df, "k", "n", "w", "lower_middle", "upper_middle") == [
        (
            key,
            len(values),
            2 * len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for key, values in groups.items()
    ]


def test_shortest_paths_match_floyd_warshall(spark):
    rng, nodes = random.Random(2), range(24)
    costs = {(node, node + 1): 1 for node in range(19)}
    costs |= {tuple(rng.sample(nodes, 2)): rng.randrange(5, 20) for _ in range(25)}
    shortest = {pair: (cost, 1) for pair, cost in costs.items()}
    for via, source, target in product(nodes, repeat=3):
        if source != target and (source, via) in shortest and (via, target) in shortest:
            distance = tuple(
                map(sum, zip(shortest[source, via], shortest[via, target]))
            )
            shortest[source, target] = min(
                shortest.get((source, target), distance), distance
            )
    edges_df = literal_table(
        spark,
        [(*pair, cost) for pair, cost in costs.items()],
        "source long, target long, cost long",
    )
    assert rows(shortest_paths(edges_df, len(nodes))) == sorted(
        (*pair, *distance) for pair, distance in shortest.items()
    )


def test_hops_from_seeds_traverses_long_path(spark):
    nodes_df = literal_table(
        spark,
        [(node, node in (0, 3)) for node in range(18)],
        "node long, is_seed boolean",
    )
    path_edges = [
        pair for node in range(15) for pair in ((node, node + 1), (node + 1, node))
    ]
    edges_df = literal_table(
        spark, [*path_edges, (16, 17), (17, 16)], "source long, target long"
    )
    expected = [(node, min(node, abs(node - 3))) for node in range(16)] + [
        (16, None),
        (17, None),
    ]
    assert rows(hops_from_seeds(nodes_df, edges_df)) == expected


def test_expected_rewards_stop_accumulating_at_sink_node(spark):
    edges_df = literal_table(
        spark,
        [(1, 1, 1, 10.0), (1, 2, 3, 6.0)],
        "source int, target int, weight int, fare double",
    )
    assert rows(expected_rewards(edges_df, ["fare"], steps=3, max_nodes=2)) == [
        (1, 4, 4 + 4 / 4 + 4 / 16)
    ]


def test_trailing_sums_span_block_boundaries_and_gaps(spark):
    rng = random.Random(3)
    series = {hour: rng.randrange(9) for hour in rng.sample(range(8_700, 8_820), 70)}
    result_df = with_trailing_sums(
        literal_table(spark, series.items(), "hour_no long, x long"), [], ["x"], [1, 24]
    )
    assert rows(result_df) == [
        (
            hour,
            x,
            series.get(hour - 1, 0),
            sum(series.get(hour - lag, 0) for lag in range(1, 25)),
        )
        for hour, x in sorted(series.items())
    ]


def test_fit_series_matches_ols_and_newey_west_formulas(spark):
    t = np.arange(60)
    y = 3 + 0.5 * t + np.random.default_rng(4).normal(size=60).cumsum()
    x = np.c_[np.ones(60), t]
    xtx_inv = np.linalg.inv(x.T @ x)
    residuals = y - x @ xtx_inv @ x.T @ y
    bartlett = np.maximum(1 - np.abs(t[:, None] - t) / 6, 0)
    robust_cov = (
        xtx_inv
        @ x.T
        @ (bartlett * np.outer(residuals, residuals))
        @ x
        @ xtx_inv
        * 60
        / 58
    )

    points_df = literal_table(
        spark,
        [("a", *point) for point in zip(t[::-1], y[::-1])],
        "k string, t int, y double",
    )
    for lags, variance in (
        (None, xtx_inv[1, 1] * residuals @ residuals / 58),
        (5, robust_cov[1, 1]),
    ):
        fit = fit_series(
            points_df, ["k"], {"trend": "t", "never": "false"}, lags
        ).first()
        assert fit.coefficient["trend"] == pytest.approx((xtx_inv @ x.T @ y)[1])
        assert fit.std_error["trend"] == pytest.approx(np.sqrt(variance))
        assert fit.coefficient["never"] is None


PANEL_SCHEMA = "unit long, period int, treated boolean, weight long, y double"


def test_two_way_fit_matches_dummy_variable_regression(spark):
    rng = np.random.default_rng(5)
    unit = rng.integers(1, 8, 500)
    period = 100 * rng.integers(0, 9, 500)
    unit[:3], period[:3] = 9, 5_000
    treated = (unit <= 3) & (period >= 500)
    y = 2.0 * treated + unit + np.sin(period) + rng.normal(size=500)
    dummies = np.c_[
        unit[:, None] == np.unique(unit), period[:, None] == np.unique(period)
    ].astype(float)
    d_resid, y_resid = (
        values - dummies @ np.linalg.lstsq(dummies, values)[0]
        for values in (treated * 1.0, y)
    )
    effect = d_resid @ y_resid / (d_resid @ d_resid)
    scores = np.bincount(unit, d_resid * (y_resid - effect * d_resid))

    observations_df = literal_table(
        spark, zip(unit, period, treated, [1] * 500, y), PANEL_SCHEMA
    )
    panel_df = (
        observations_df.groupBy("unit", "period", "treated")
        .sum("weight", "y")
        .toDF(*observations_df.columns)
    )
    fit = TwoWayFit.of(panel_df, ["y"], units=10)
    assert (fit.weight, fit.treated_weight, fit.effects) == (
        500,
        treated.sum(),
        [pytest.approx(effect)],
    )
    assert fit.clustered_errors() == [
        pytest.approx(np.sqrt(scores @ scores * 8 / 7) / (d_resid @ d_resid))
    ]


@pytest.mark.parametrize(
    "treated_cells",
    [set(), {(1, 1), (2, 1)}, {(1, 0), (1, 1)}],
    ids=["nobody", "a whole period", "a whole unit"],
)
def test_treatment_collinear_with_fixed_effects_has_no_estimate(spark, treated_cells):
    cells = [
        (*cell, cell in treated_cells, 3 + 4 * sum(cell), 1.7 * cell[0])
        for cell in product((1, 2), (0, 1))
    ]
    assert TwoWayFit.of(
        literal_table(spark, cells, PANEL_SCHEMA), ["y"], units=3
    ).effects == [None]


def test_study_window_requires_whole_months():
    assert (
        Settings().months,
        Settings().days_before_toll,
        Settings().days_after_toll,
    ) == (41, 735, 512)
    with pytest.raises(ValueError):
        Settings(end=date(2026, 5, 31))
