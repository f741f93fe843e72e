"""Historical earnings by zone: rankings per occupied hour, expected shift value and next-zone recommendations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall.dataset import Dataset
from flagfall.operators.context import with_time_features
from flagfall.operators.graphs import expected_rewards
from flagfall.operators.grids import expand_by_values, zone_ids
from flagfall.operators.ranking import top_per_group
from flagfall.settings import DEFAULTS, Settings

MIN_RANKED_TRIPS = 5
RANKED_ZONES = 5
RECOMMENDED_ZONES = 3
RIDES_PER_SHIFT = 8

# Z-score for a one-sided 95% lower confidence bound on the mean.
_CONFIDENCE_Z_SCORE = 1.645


def zone_earnings_ranking(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the top five pickup zones by fares and tips per occupied hour, for each weekday and weekend hour."""
    group_keys = ("pickup_is_weekend", "pickup_hour")
    earnings = (
        Dataset(spark, data_dir, settings)
        .trips.filter("trip_micros > 0")
        .groupBy(*group_keys, "pulocationid")
        .agg(
            expr("count(*) AS trips"),
            expr(
                "60 * sum(fare_amount + coalesce(tip_amount, 0)) / sum(trip_minutes) AS earnings_per_hour"
            ),
        )
        .filter(f"trips >= {MIN_RANKED_TRIPS}")
    )
    top_zones = top_per_group(
        earnings,
        group_keys,
        "round(earnings_per_hour, 6) DESC, pulocationid",
        RANKED_ZONES,
        "zone_rank",
    )
    return top_zones.select(
        *group_keys, "zone_rank", "pulocationid", "trips", "earnings_per_hour"
    )


def shift_value_by_zone(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute expected fares per starting zone over the next eight rides, each starting where the previous one ends."""
    routes = Dataset(spark, data_dir, settings).volumes("pulocationid", "dolocationid")
    transitions = routes.withColumnsRenamed(
        {"pulocationid": "source", "dolocationid": "target", "trips": "weight"}
    )
    return expected_rewards(
        transitions, ("fares", "minutes"), RIDES_PER_SHIFT, settings.last_zone
    ).selectExpr(
        "source AS pulocationid",
        "weight AS trips",
        "fares AS expected_fares",
        "minutes AS expected_minutes",
        "try_divide(60 * fares, minutes) AS fares_per_hour",
    )


def recommend_next_zones(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each zone and hour, rank the zone and its neighbors by the lower confidence bound of their hourly fares."""
    data = Dataset(spark, data_dir, settings)
    stay_moves = zone_ids(spark, settings).selectExpr(
        "pulocationid AS current_zone", "pulocationid AS target_zone"
    )
    neighbor_moves = data.adjacency.select("locationid", "neighbor_id").filter(
        f"locationid BETWEEN 1 AND {settings.last_zone}"
    )
    candidates = stay_moves.union(neighbor_moves).selectExpr(
        "*", "explode(array(false, true)) AS is_weekend"
    )
    scored_moves = (
        expand_by_values(candidates, "hour_of_day", range(24))
        .join(
            _hourly_fare_stats(data),
            ["target_zone", "is_weekend", "hour_of_day"],
            "left",
        )
        .withColumns(
            {
                name: expr(f"coalesce({name}, 0)")
                for name in ("expected_takings", "cautious_takings")
            }
        )
    )
    group_keys = ("current_zone", "is_weekend", "hour_of_day")
    order_by = (
        "round(cautious_takings, 6) DESC, target_zone != current_zone, target_zone"
    )
    top_zones = top_per_group(
        scored_moves, group_keys, order_by, RECOMMENDED_ZONES, "zone_rank"
    )
    return top_zones.select(
        *group_keys, "zone_rank", "target_zone", "expected_takings", "cautious_takings"
    )


def _hourly_fare_stats(data: Dataset) -> DataFrame:
    """Compute the mean and lower confidence bound of total fares per zone and hour, for weekdays and weekends.

    Days without trips count as 0. The mean and variance are adjusted for them without generating zero-filled rows.
    """
    settings = data.settings
    weekend_days = sum(
        (settings.start + timedelta(day)).weekday() >= 5 for day in range(settings.days)
    )
    return (
        with_time_features(data.volumes("pulocationid", "hour_no"))
        .groupBy(expr("pulocationid AS target_zone"), "is_weekend", "hour_of_day")
        .agg(
            expr("count(*) AS busy"),
            expr("avg(fares) AS busy_mean"),
            expr("var_pop(fares) AS busy_variance"),
        )
        .selectExpr(
            "*",
            f"IF(is_weekend, {weekend_days}, {settings.days - weekend_days}) AS days",
        )
        .selectExpr(
            "*",
            "busy_mean * busy / days AS expected_takings",
            "busy * (busy_variance + pow(busy_mean, 2) * (days - busy) / days) / (days - 1) AS variance",
        )
        .withColumn(
            "cautious_takings",
            expr(
                f"greatest(expected_takings - {_CONFIDENCE_Z_SCORE} * sqrt(variance / days), 0)"
            ),
        )
    )
