"""Diagnostics on monthly demand: an event study and nearest-neighbor matching on pre-toll demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall.dataset import Dataset
from flagfall.functions.clock import year_month
from flagfall.operators.joins import broadcast_if_within_limit
from flagfall.operators.ranking import top_per_group
from flagfall.plans.impact.design import (
    difference_in_means,
    monthly_levels,
    daily_zone_volumes,
    assign_treatment_groups,
)
from flagfall.settings import DEFAULTS, Settings
from flagfall.storage import materialize

MATCHES_PER_ZONE = 3


def toll_event_study(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the monthly difference between treated and control zones, relative to the last pre-toll month.

    Under parallel trends, the pre-toll effects are close to zero.
    """
    data = Dataset(spark, data_dir, settings)
    return estimate_event_study(
        monthly_levels(
            daily_zone_volumes(data), assign_treatment_groups(data), settings
        )
    )


def matched_control_zones(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each treated zone to the three most similar zones outside the toll area and compare pre/post changes."""
    data = Dataset(spark, data_dir, settings)
    return match_controls(
        materialize(
            monthly_levels(
                daily_zone_volumes(data), assign_treatment_groups(data), settings
            )
        ),
        settings,
    )


def estimate_event_study(levels: DataFrame, *keys: str) -> DataFrame:
    """Estimate event study effects from monthly levels, grouped by ``keys``."""
    baseline = f"max(IF(months_from_toll = -1, level, NULL)) OVER (PARTITION BY {', '.join(['pulocationid', *keys])})"
    changes = levels.select(
        *keys,
        year_month(),
        "months_from_toll",
        "treated",
        expr(f"level - {baseline} AS change"),
    )
    effects = difference_in_means(changes, *keys, "year_month", "months_from_toll")
    return effects.drop("treated_zones", "control_zones").orderBy(
        *keys, "months_from_toll"
    )


def match_controls(levels: DataFrame, settings: Settings) -> DataFrame:
    """Find the nearest controls by Euclidean distance between pre-toll monthly levels, breaking ties by lowest id."""
    candidates = levels.filter("crz_overlap_fraction = 0").selectExpr(
        "months_from_toll", "pulocationid AS control_zone", "level AS control_level"
    )
    pre_filter = "FILTER (WHERE months_from_toll < 0)"
    post_filter = "FILTER (WHERE months_from_toll >= 0)"
    pairs = (
        levels.filter("treated")
        .join(
            broadcast_if_within_limit(candidates, settings.last_zone * settings.months),
            "months_from_toll",
        )
        .withColumn("gap", expr("level - control_level"))
        .groupBy(expr("pulocationid AS treated_zone"), "control_zone")
        .agg(
            expr(f"sqrt(coalesce(sum(gap * gap) {pre_filter}, 0)) AS distance"),
            expr(f"avg(gap) {post_filter} - avg(gap) {pre_filter} AS effect"),
        )
    )
    matches = top_per_group(
        pairs,
        ["treated_zone"],
        "round(distance, 9), control_zone",
        MATCHES_PER_ZONE,
        "match_rank",
    )
    return matches.select(
        "treated_zone", "match_rank", "control_zone", "distance", "effect"
    )
