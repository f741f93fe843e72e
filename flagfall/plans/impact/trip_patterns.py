"""Trip-level effects of the toll, estimated with a two-way (zone and day) fixed effects regression."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.dataset import Dataset
from flagfall.frames import literal_table
from flagfall.operators.fixed_effects import TwoWayFit
from flagfall.operators.joins import join_zones
from flagfall.plans.impact.design import daily_zone_volumes, assign_treatment_groups
from flagfall.settings import DEFAULTS, Settings

# Maps each per-trip outcome to the volume column that holds its total.
PATTERN_OUTCOMES = {"distance": "miles", "minutes": "minutes", "fare": "fares"}


def toll_trip_pattern_effect(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the toll's effect on trip distance, duration and fare, with zone and day fixed effects."""
    data = Dataset(spark, data_dir, settings)
    fit = fit_patterns(
        daily_zone_volumes(data),
        assign_treatment_groups(data),
        settings.toll_start,
        settings,
    )
    rows = [
        (outcome, effect, fit.weight, fit.treated_weight)
        for outcome, effect in zip(PATTERN_OUTCOMES, fit.effects)
    ]
    return literal_table(
        spark, rows, "outcome string, effect double, trips bigint, treated_trips bigint"
    )


def fit_patterns(
    days: DataFrame, zones: DataFrame, start: date, settings: Settings
) -> TwoWayFit:
    """Fit all three outcomes with treatment beginning on ``start``. Zones without a geometry are excluded."""
    panel = join_zones(days, zones, settings).filter("treated IS NOT NULL")
    design = panel.selectExpr(
        "pulocationid AS unit",
        "unix_date(pickup_date) AS period",
        f"treated AND pickup_date >= DATE '{start}' AS treated",
        "trips AS weight",
        *PATTERN_OUTCOMES.values(),
    )
    return TwoWayFit.of(design, list(PATTERN_OUTCOMES.values()), settings.last_zone)


def pattern_effects(
    days: DataFrame, zones: DataFrame, start: date, settings: Settings
) -> DataFrame:
    """Return one row per outcome with its ``effect`` and zone-clustered ``std_error``."""
    fit = fit_patterns(days, zones, start, settings)
    rows = zip(PATTERN_OUTCOMES, fit.effects, fit.clustered_errors())
    return literal_table(
        days.sparkSession, rows, "outcome string, effect double, std_error double"
    )
