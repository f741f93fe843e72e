"""Difference-in-differences on weekly volumes: the main estimate, placebo tests and a bootstrap confidence interval.

Outcomes are ln(1 + x), so an effect of -0.1 is a decrease of about 10%. Weeks are indexed from the toll start date, and
only complete weeks are used. Each zone is collapsed to a single pre/post change before zones are compared, which keeps
the standard errors robust to arbitrary serial correlation (Bertrand, Duflo and Mullainathan, 2004).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, stack, when

from flagfall.dataset import Dataset
from flagfall.operators.enrichment import with_zone_names
from flagfall.operators.grids import expand_by_values
from flagfall.operators.joins import spread
from flagfall.operators.volumes import roll_up_volumes
from flagfall.plans.impact.design import (
    difference_in_means,
    weeks_from_toll,
    whole_weeks,
    daily_zone_volumes,
    assign_treatment_groups,
)
from flagfall.settings import DEFAULTS, Settings

PLACEBO_SPACING_WEEKS = 13
REPLICATES = 2_000


def toll_difference_in_differences(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the toll's effect on trips and fares against both citywide and same-borough control zones."""
    data = Dataset(spark, data_dir, settings)
    zones = with_zone_names(assign_treatment_groups(data), data.zone_lookup, settings)
    return estimate_effects(daily_zone_volumes(data), zones, settings)


def toll_placebo_dates(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rerun the estimate on pre-toll placebo dates to detect trends that could be mistaken for the toll's effect."""
    data = Dataset(spark, data_dir, settings)
    return (
        estimate_placebos(
            daily_zone_volumes(data), assign_treatment_groups(data), settings
        )
        .filter("outcome = 'trips'")
        .drop("outcome")
    )


def toll_effect_bootstrap(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a 95% confidence interval for the toll's effect on trips with a zone-level cluster bootstrap."""
    data = Dataset(spark, data_dir, settings)
    return bootstrap_effect(
        daily_zone_volumes(data), assign_treatment_groups(data), settings
    )


def estimate_effects(
    days: DataFrame, zones: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate the effect for each outcome and control group. ``zones`` must include ``pickup_borough``."""
    borough_treatment = when(
        col("treated") | (col("pickup_borough") == settings.toll_borough),
        col("treated"),
    )
    designs = stack(
        lit(2),
        lit("all"),
        col("treated"),
        lit(settings.toll_borough.lower()),
        borough_treatment,
    )
    changes = _pre_post_changes(days, zones, whole_weeks(settings), range(1), settings)
    return difference_in_means(
        changes.select("outcome", "change", designs.alias("control_group", "treated")),
        "outcome",
        "control_group",
    )


def estimate_placebos(
    days: DataFrame, zones: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate the effect for each outcome and placebo date, using pre-toll weeks only."""
    changes = _pre_post_changes(
        days,
        zones,
        range(whole_weeks(settings).start, 0),
        placebo_weeks(settings),
        settings,
    )
    return difference_in_means(changes, "outcome", "start_week").selectExpr(
        "outcome",
        f"date_add(DATE '{settings.toll_start}', 7 * start_week) AS placebo_date",
        "effect",
        "std_error",
    )


def bootstrap_effect(
    days: DataFrame, zones: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row with the effect on trips and its bootstrap standard error and confidence interval.

    Zones are resampled within each treatment group from a list sorted by zone id. Each draw uses a hash of its group,
    replicate and position instead of a random number, so the result is independent of input order and task retries.
    """
    groups = (
        _pre_post_changes(days, zones, whole_weeks(settings), range(1), settings)
        .filter("outcome = 'trips' AND treated IS NOT NULL")
        .groupBy("treated")
        .agg(
            expr(
                "sort_array(collect_list(struct(pulocationid, change))).change AS changes"
            ),
            expr("avg(change) AS observed"),
        )
    )
    sampled_change = "changes[pmod(xxhash64(treated, replicate, slot), size(changes))]"
    resampled_mean = f"aggregate(sequence(1, size(changes)), 0D, (total, slot) -> total + {sampled_change}) / size(changes)"
    differences = [
        expr(
            f"max({mean}) FILTER (WHERE treated) - max({mean}) FILTER (WHERE NOT treated) AS {mean}"
        )
        for mean in ("observed", "resampled")
    ]
    return (
        expand_by_values(groups, "replicate", range(REPLICATES))
        .transform(spread, "replicate", REPLICATES)
        .selectExpr(
            "treated", "replicate", "observed", f"{resampled_mean} AS resampled"
        )
        .groupBy("replicate")
        .agg(*differences)
        .selectExpr(
            "round(max(observed), 12) AS effect",
            f"{REPLICATES} AS replicates",
            "round(stddev(resampled), 12) AS std_error",
            "round(percentile(resampled, 0.025), 12) AS ci_low",
            "round(percentile(resampled, 0.975), 12) AS ci_high",
        )
    )


def placebo_weeks(settings: Settings) -> range:
    """Return the placebo start weeks, each with at least ``PLACEBO_SPACING_WEEKS`` pre-toll weeks on both sides."""
    spacing = PLACEBO_SPACING_WEEKS
    return range(whole_weeks(settings).start + spacing, 1 - spacing, spacing)


def _pre_post_changes(
    days: DataFrame,
    zones: DataFrame,
    weeks: range,
    start_weeks: range,
    settings: Settings,
) -> DataFrame:
    """Compute the post minus pre mean level within ``weeks`` for each zone, ``outcome`` and ``start_week``.

    The post period includes ``start_week``. Weeks without trips have level 0 and add nothing to either sum, so missing
    weeks do not need to be filled in.
    """
    volumes = roll_up_volumes(days, "pulocationid", weeks_from_toll(settings)).filter(
        f"week >= {weeks.start} AND week < {weeks.stop}"
    )
    weight = f"1 / IF(week >= start_week, {weeks.stop} - start_week, {weeks.start} - start_week)"
    keys = [*zones.columns, "start_week"]
    outcomes = ["trips", "fares"]
    return (
        expand_by_values(
            zones.join(volumes, "pulocationid", "left"), "start_week", start_weeks
        )
        .groupBy(*keys)
        .agg(
            *(
                expr(f"coalesce(sum(log1p({name}) * {weight}), 0) AS {name}")
                for name in outcomes
            )
        )
        .unpivot(keys, outcomes, "outcome", "change")
    )
