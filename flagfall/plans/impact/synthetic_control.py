"""Synthetic control for the toll area (Abadie et al., 2010), with an intercept and a ridge penalty."""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.frames import literal_table
from flagfall.operators.grids import expand_by_values
from flagfall.operators.joins import join_zones
from flagfall.plans.impact.design import (
    weeks_from_toll,
    whole_weeks,
    assign_treatment_groups,
)
from flagfall.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

PENALTY = 0.01

_TOLERANCE = 1e-12


def toll_synthetic_control(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit a synthetic control to the toll area's pre-toll weekly demand and report the gap for every week.

    Demand is ln(1 + trips), and ``actual`` is its mean over the treated zones. The donor pool contains zones entirely
    outside the toll area with at least one pre-toll pickup. ``effect`` is the mean post-toll gap. The donor weights and
    the intercept are written to ``synthetic_control_weights``.
    """
    data = Dataset(spark, data_dir, settings)
    weeks = whole_weeks(settings)
    volumes = data.volumes("pulocationid", weeks_from_toll(settings))
    grid = expand_by_values(assign_treatment_groups(data), "week", weeks).join(
        volumes, ["pulocationid", "week"], "left"
    )
    has_pre_toll_trips = (
        "bool_or(week < 0 AND trips > 0) OVER (PARTITION BY pulocationid)"
    )
    panel = storage.materialize(
        grid.selectExpr(
            "pulocationid",
            "week",
            "treated",
            "log1p(nvl(trips, 0)) AS level",
            f"crz_overlap_fraction = 0 AND {has_pre_toll_trips} AS is_donor",
        )
    )
    path = f"{storage.output_folder(spark, out_dir)}/synthetic_control_weights"
    weights = storage.replace_table(_fit_donor_weights(panel.where("week < 0")), path)
    series = storage.materialize(
        join_zones(panel, weights, settings)
        .groupBy("week")
        .agg(
            expr("avg(level) FILTER (WHERE treated) AS actual"),
            expr("max(constant) + sum(weight * level) AS synthetic"),
        )
        .withColumn("gap", expr("actual - synthetic"))
    )
    pre_toll_rmse, effect = series.selectExpr(
        "sqrt(avg(gap * gap) FILTER (WHERE week < 0))",
        "avg(gap) FILTER (WHERE week >= 0)",
    ).first()
    log.info("The root mean squared gap before the toll is %s", pre_toll_rmse)
    week_start = expr(f"date_add(DATE '{settings.toll_start}', 7 * week) AS week_start")
    return series.select(
        week_start,
        "actual",
        "synthetic",
        "gap",
        lit(effect).cast("double").alias("effect"),
    )


def solve_simplex_weights(quadratic: np.ndarray, linear: np.ndarray) -> np.ndarray:
    """Return the weights w that minimize w'Qw - 2l'w subject to w >= 0 and sum(w) = 1, for a positive definite Q.

    Uses an active-set method: step towards the optimum over the free weights, fix any weight that reaches zero, and
    release a fixed weight if the gradient shows that increasing it would reduce the objective.
    """
    weights = np.full(len(linear), 1 / len(linear))
    is_free = np.ones(len(linear), bool)
    while True:
        unconstrained, correction = np.linalg.solve(
            quadratic[np.ix_(is_free, is_free)],
            np.c_[linear[is_free], np.ones(is_free.sum())],
        ).T
        multiplier = (1 - unconstrained.sum()) / correction.sum()
        optimum = np.zeros(len(linear))
        optimum[is_free] = unconstrained + multiplier * correction
        if len(negative_idx := np.flatnonzero(optimum < 0)):
            step_sizes = weights[negative_idx] / (
                weights[negative_idx] - optimum[negative_idx]
            )
            weights += step_sizes.min() * (optimum - weights)
            is_free[negative_idx[step_sizes.argmin()]] = False
            continue
        weights = optimum
        neg_gradient = np.where(is_free, 0, linear + multiplier - quadratic @ optimum)
        if neg_gradient.max() <= _TOLERANCE:
            return weights
        is_free[neg_gradient.argmax()] = True


def _fit_donor_weights(pre_toll_panel: DataFrame) -> DataFrame:
    """Fit each donor's ``weight`` and the ``constant``. Collects at most one row per zone and week to the driver."""
    schema = "pulocationid bigint, weight double, constant double"
    levels = pre_toll_panel.where("treated OR is_donor").toArrow().to_pandas()
    if levels.treated.nunique() < 2:
        return literal_table(pre_toll_panel.sparkSession, [], schema)
    target = levels[levels.treated].groupby("week")["level"].mean().to_numpy()
    donors = levels[~levels.treated].pivot(
        index="week", columns="pulocationid", values="level"
    )
    centered = (donors - donors.mean()).to_numpy()
    quadratic = centered.T @ centered / len(target) + PENALTY * np.eye(
        centered.shape[1]
    )
    weights = solve_simplex_weights(quadratic, centered.T @ target / len(target))
    intercept = target.mean() - donors.mean().to_numpy() @ weights
    return literal_table(
        pre_toll_panel.sparkSession,
        [(*donor, intercept) for donor in zip(donors.columns, weights)],
        schema,
    )
