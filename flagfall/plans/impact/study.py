"""End-to-end impact study: run all estimators from a single scan of the clean trips and assign outcome verdicts."""

import logging
from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.frames import union_all
from flagfall.operators.enrichment import with_zone_names
from flagfall.operators.volumes import volume_aggregates
from flagfall.plans.impact import differences, monthly, time_series
from flagfall.plans.impact.design import monthly_levels, assign_treatment_groups
from flagfall.plans.impact.trip_patterns import PATTERN_OUTCOMES, pattern_effects
from flagfall.plans.impact.verdicts import assign_verdicts
from flagfall.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)


def toll_impact_study(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Assess the toll's effect on demand, revenue and trip patterns, and write results and verdicts to ``impact``."""
    impact_dir = f"{storage.output_folder(spark, out_dir)}/impact"
    results = storage.replace_tables(
        run_impact_analyses(Dataset(spark, data_dir, settings)), impact_dir
    )
    estimates = _estimates_by_role(results)
    verdicts = storage.replace_table(
        assign_verdicts(estimates, settings.months), f"{impact_dir}/verdicts"
    )
    for row in verdicts.collect():
        log.info(
            "Toll effect on %s: %s (%s %s)",
            row.outcome,
            row.verdict,
            row.effect,
            row.unit,
        )
    return verdicts


def run_impact_analyses(data: Dataset) -> dict[str, DataFrame]:
    """Return all estimates and diagnostics keyed by name. Results match the standalone jobs where those exist.

    A single outlier, such as a 20,000-mile trip, can shift a mean more than the toll does. ``log_trip_patterns``
    therefore reruns the trip-level regression on ln(1 + x) as a cross-check that is far less sensitive to outliers.
    """
    settings = data.settings
    log_source_columns = {
        "miles": "trip_distance",
        "minutes": "trip_minutes",
        "fares": "fare_amount",
    }
    log_totals = [
        expr(f"sum(log1p({column})) AS log_{name}")
        for name, column in log_source_columns.items()
    ]
    days, zones = storage.run_concurrently(
        data.spark,
        lambda: storage.materialize(
            data.trips.groupBy("pulocationid", "pickup_date").agg(
                *volume_aggregates(), *log_totals
            )
        ),
        lambda: storage.materialize(
            with_zone_names(assign_treatment_groups(data), data.zone_lookup, settings)
        ),
    )
    log_volumes = days.withColumns(
        {name: col(f"log_{name}") for name in log_source_columns}
    )
    patterns, log_patterns, pattern_placebos = storage.run_concurrently(
        data.spark,
        partial(pattern_effects, days, zones, settings.toll_start, settings),
        partial(pattern_effects, log_volumes, zones, settings.toll_start, settings),
        partial(_pattern_placebos, days, zones, settings),
    )
    monthly_panel = storage.materialize(monthly_levels(days, zones, settings))
    return {
        "difference_in_differences": differences.estimate_effects(
            days, zones, settings
        ),
        "placebo_dates": union_all(
            differences.estimate_placebos(days, zones, settings), *pattern_placebos
        ),
        "bootstrap": differences.bootstrap_effect(days, zones, settings),
        "event_study": monthly.estimate_event_study(
            _monthly_outcome_levels(monthly_panel), "outcome"
        ),
        "matched_controls": monthly.match_controls(monthly_panel, settings),
        "borough_breaks": time_series.borough_breaks(
            with_zone_names(days, data.zone_lookup, settings), settings
        ),
        "controlled_breaks": time_series.controlled_breaks(
            days, zones, data.hours, settings
        ),
        "trip_patterns": patterns,
        "log_trip_patterns": log_patterns,
    }


def _pattern_placebos(
    days: DataFrame, zones: DataFrame, settings: Settings
) -> list[DataFrame]:
    pre_toll_volumes = days.filter(f"pickup_date < DATE '{settings.toll_start}'")
    placebo_dates = [
        settings.toll_start + timedelta(weeks=week)
        for week in differences.placebo_weeks(settings)
    ]
    fit_tasks = [
        partial(pattern_effects, pre_toll_volumes, zones, day, settings)
        for day in placebo_dates
    ]
    effects = storage.run_concurrently(days.sparkSession, *fit_tasks)
    return [
        df.withColumn("placebo_date", lit(day))
        for day, df in zip(placebo_dates, effects)
    ]


def _monthly_outcome_levels(monthly_panel: DataFrame) -> DataFrame:
    """Unpivot to one level per outcome. Trip pattern levels are per-trip means, null for zone-months without trips."""
    level_exprs = {"trips": "level", "fares": "log1p(nvl(fares, 0))"}
    level_exprs |= {
        outcome: f"{total} / trips" for outcome, total in PATTERN_OUTCOMES.items()
    }
    stack_args = ", ".join(
        f"'{outcome}', {level}" for outcome, level in level_exprs.items()
    )
    return monthly_panel.selectExpr(
        "* EXCEPT (level)",
        f"stack({len(level_exprs)}, {stack_args}) AS (outcome, level)",
    )


def _estimates_by_role(results: Mapping[str, DataFrame]) -> DataFrame:
    did_estimates = results["difference_in_differences"]
    tables_by_role = {
        "main": [
            did_estimates.filter("control_group = 'all'"),
            results["trip_patterns"],
        ],
        "adjusted": [results["controlled_breaks"]],
        "placebo": [results["placebo_dates"]],
        "pre_trend": [results["event_study"].filter("months_from_toll < -1")],
        "cross_check": [
            did_estimates.filter("control_group != 'all'"),
            results["log_trip_patterns"],
            results["matched_controls"].selectExpr(
                "'trips' AS outcome", "avg(effect) AS effect"
            ),
            results["bootstrap"].selectExpr(
                "'trips' AS outcome", "explode(array(ci_low, ci_high)) AS effect"
            ),
        ],
    }
    return union_all(
        *(
            df.withColumn("role", lit(role))
            for role, tables in tables_by_role.items()
            for df in tables
        )
    )
