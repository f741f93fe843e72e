"""Shared building blocks for the estimators: the zone-day panel, treatment assignment and difference in means.

Every estimator starts from volumes aggregated by zone and day. The size of that table does not depend on the trip
count, so the scan is the only step that scales with the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flagfall.dataset import Dataset
from flagfall.functions.clock import months_since
from flagfall.operators.grids import expand_by_months, zone_ids
from flagfall.operators.joins import join_zones
from flagfall.operators.volumes import roll_up_volumes
from flagfall.settings import Settings


def daily_zone_volumes(data: Dataset) -> DataFrame:
    """Aggregate volumes by ``pulocationid`` and ``pickup_date``."""
    return data.volumes("pulocationid", "pickup_date")


def assign_treatment_groups(data: Dataset) -> DataFrame:
    """Return every valid zone with its ``crz_overlap_fraction`` and ``treated`` flag (null if it has no geometry)."""
    zones = join_zones(
        zone_ids(data.spark, data.settings), data.zone_flags, data.settings
    )
    return zones.withColumnRenamed("is_crz_zone", "treated")


def whole_weeks(settings: Settings) -> range:
    """Return the indices of the complete weeks in the study window. Week 0 begins on the toll start date."""
    if min(settings.days_before_toll, settings.days_after_toll) < 7:
        raise ValueError(
            "The study window needs a whole week on each side of the toll's start"
        )
    return range(-(settings.days_before_toll // 7), settings.days_after_toll // 7)


def weeks_from_toll(settings: Settings) -> Column:
    """Return the ``week`` index of ``pickup_date``, relative to the toll start date."""
    return expr(
        f"floor(datediff(pickup_date, DATE '{settings.toll_start}') / 7) AS week"
    )


def difference_in_means(changes: DataFrame, *keys: str) -> DataFrame:
    """Compute the treated minus control mean of ``change`` and its standard error, with zones as the sampling unit."""
    group_filters = {
        "treated": "FILTER (WHERE treated)",
        "control": "FILTER (WHERE NOT treated)",
    }
    agg_functions = {"zones": "count", "mean": "avg", "variance": "var_samp"}
    agg_exprs = [
        expr(f"{function}(change) {group_filter} AS {group}_{name}")
        for group, group_filter in group_filters.items()
        for name, function in agg_functions.items()
    ]
    return (
        changes.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(
            *keys,
            "treated_zones",
            "control_zones",
            "treated_mean - control_mean AS effect",
            f"sqrt({' + '.join(f'try_divide({group}_variance, {group}_zones)' for group in group_filters)}) AS std_error",
        )
    )


def monthly_levels(days: DataFrame, zones: DataFrame, settings: Settings) -> DataFrame:
    """Build a balanced zone-month panel with ``months_from_toll`` and ``level``, defined as ln(1 + trips)."""
    monthly_volumes = roll_up_volumes(
        days, "pulocationid", expr("trunc(pickup_date, 'MM') AS month_start")
    )
    grid = expand_by_months(zones, settings).join(
        monthly_volumes, ["pulocationid", "month_start"], "left"
    )
    return grid.withColumns(
        {
            "months_from_toll": months_since(settings.toll_start, "month_start"),
            "level": expr("log1p(nvl(trips, 0))"),
        }
    )
