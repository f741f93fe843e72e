"""Hourly dimension tables: time features, weather, holidays and toll period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.functions.clock import (
    first_hour,
    hour_start,
    is_weekend,
    midnight_literal,
)
from flagfall.operators.joins import broadcast_if_within_limit
from flagfall.operators.ranking import best_per_key
from flagfall.settings import Settings
from flagfall.sources.weather import MEASURES, RECENCY_COLUMNS

HEAVY_RAIN_MM = 2.5


def with_time_features(df: DataFrame) -> DataFrame:
    """Add ``hr``, ``hour_of_day``, ``pickup_weekday`` and ``is_weekend``, derived from ``hour_no``."""
    return df.withColumn("hr", hour_start()).withColumns(
        {
            "hour_of_day": expr("int(hour_no % 24)"),
            "pickup_weekday": expr("dayofweek(hr)"),
            "is_weekend": is_weekend("hr"),
        }
    )


def hourly_weather(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return exactly one row per ``hour_no`` in the study window, with its latest reading, or nulls if it has none."""
    hour_spine = readings.sparkSession.range(
        first_hour(settings.start), first_hour(settings.end), numPartitions=1
    )
    latest = best_per_key(readings, ["weather_datetime"], RECENCY_COLUMNS).selectExpr(
        "weather_datetime AS hr", *MEASURES
    )
    return with_time_features(hour_spine.toDF("hour_no")).join(latest, "hr", "left")


def hourly_context(
    readings: DataFrame, holidays: DataFrame, settings: Settings
) -> DataFrame:
    """Extend ``hourly_weather`` with the toll period and ``is_holiday``. Holidays are deduplicated before the join."""
    hours = hourly_weather(readings, settings)
    in_window = holidays.filter(
        f"holiday_date >= DATE '{settings.start}' AND holiday_date < DATE '{settings.end}'"
    )
    holiday_dates = broadcast_if_within_limit(
        in_window.select("holiday_date").distinct(), settings.days
    )
    return hours.join(
        holiday_dates, expr("date(hr) = holiday_date"), "left"
    ).selectExpr(
        *hours.columns,
        f"hr >= {midnight_literal(settings.toll_start)} AS post_congestion_pricing",
        "holiday_date IS NOT NULL AS is_holiday",
    )


def join_hours(df: DataFrame, hours: DataFrame, settings: Settings) -> DataFrame:
    """Inner-join a dimension table with one row per ``hour_no`` in the study window."""
    return df.join(broadcast_if_within_limit(hours, settings.hours), "hour_no")
