"""Driving times between zones, including pairs with few direct trips."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.dataset import Dataset
from flagfall.functions.clock import MICROS_PER_SECOND
from flagfall.operators.graphs import shortest_paths
from flagfall.operators.medians import middle_values
from flagfall.settings import DEFAULTS, Settings
from flagfall.storage import materialize

MIN_TRIPS_PER_LEG = 3

# Trip duration in whole seconds. Null for trips within a single zone or shorter than one second.
LEG_SECONDS = f"IF(pulocationid != dolocationid, nullif(trip_micros div {MICROS_PER_SECOND}, 0), NULL)"


def fastest_reposition_times(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the driving time between any two zones as the shortest path over observed routes."""
    return travel_times(Dataset(spark, data_dir, settings).trips, settings)


def travel_times(
    trips: DataFrame, settings: Settings, buckets: DataFrame | None = None
) -> DataFrame:
    """Return the shortest travel time for each ordered pair of connected zones.

    A leg is a route with at least ``MIN_TRIPS_PER_LEG`` trips, weighted by their lower median duration.
    ``buckets`` optionally supplies precomputed bucket counts for ``middle_values``.
    """
    durations = trips.selectExpr(
        "pulocationid AS source", "dolocationid AS target", f"{LEG_SECONDS} AS seconds"
    )
    route_keys = ["source", "target"]
    valid_durations = durations.filter("seconds IS NOT NULL")
    medians = middle_values(
        valid_durations,
        route_keys,
        "seconds",
        settings.last_zone**2,
        min_rows=MIN_TRIPS_PER_LEG,
        buckets=buckets,
    )
    legs = materialize(medians.selectExpr(*route_keys, "lower_middle AS cost"))
    return (
        shortest_paths(legs, settings.last_zone)
        .join(legs.withColumnRenamed("cost", "direct_seconds"), route_keys, "left")
        .selectExpr(
            "source AS from_zone",
            "target AS to_zone",
            "cost AS travel_seconds",
            "legs",
            "direct_seconds",
        )
    )
