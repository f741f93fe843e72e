"""Analysis of how hourly demand inside and outside the toll area varies with weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall.dataset import Dataset
from flagfall.functions.clock import hour_start
from flagfall.functions.numeric import correlation
from flagfall.operators.context import HEAVY_RAIN_MM
from flagfall.operators.volumes import roll_up_volumes, aggregate_trips
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.weather import MEASURES


def hourly_demand(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count pickups per local hour inside and outside the toll area. Hours without pickups are omitted."""
    return _hourly_series(Dataset(spark, data_dir, settings))


def demeaned_demand(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join hourly demand to weather and remove the hour-of-day seasonality from demand."""
    dataset = Dataset(spark, data_dir, settings)
    return demean_with_weather(_hourly_series(dataset), dataset.weather)


def weather_correlation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate demand, net of hour-of-day seasonality, with precipitation, temperature and snowfall."""
    return correlate_with_weather(demeaned_demand(spark, data_dir, settings=settings))


def severe_weather_demand(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare demand across dry, rain, heavy rain and snow hours to find effects a linear correlation would miss."""
    weather_kind = expr(f"""
        CASE WHEN precipitation IS NULL OR snowfall IS NULL THEN 'unknown'
             WHEN snowfall > 0 THEN 'snow'
             WHEN precipitation >= {HEAVY_RAIN_MM} THEN 'heavy_rain'
             WHEN precipitation > 0 THEN 'rain'
             ELSE 'dry'
        END AS weather_kind
    """)
    return (
        demeaned_demand(spark, data_dir, settings=settings)
        .groupBy("pickup_is_crz_zone", weather_kind)
        .agg(
            expr("count(*) AS hour_count"),
            expr("avg(trips) AS avg_trips"),
            expr("avg(trips_dev) AS avg_trips_dev"),
        )
    )


def count_by_clock_hour(volumes: DataFrame) -> DataFrame:
    """Roll up volumes to hourly trip counts. Requires the ``hour_no`` and ``pickup_is_crz_zone`` columns."""
    hourly_volumes = roll_up_volumes(
        volumes, "hour_no", "pickup_is_crz_zone"
    ).withColumn("hr", hour_start())
    return hourly_volumes.selectExpr(
        "hr", "hour(hr) AS hour_of_day", "pickup_is_crz_zone", "trips"
    )


def demean_with_weather(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Join hourly demand to weather readings and add ``trips_dev``: trips minus the mean for that hour of day.

    The mean is computed after the join, so it covers exactly the returned rows. Each window partition holds one row
    per day and reading, regardless of trip volume.
    """
    joined = demand.filter("pickup_is_crz_zone IS NOT NULL").join(
        weather, expr("hr = weather_datetime")
    )
    mean_trips_expr = "avg(trips) OVER (PARTITION BY hour_of_day, pickup_is_crz_zone)"
    return joined.selectExpr(
        *demand.columns, *MEASURES, f"trips - {mean_trips_expr} AS trips_dev"
    )


def correlate_with_weather(demeaned: DataFrame) -> DataFrame:
    return demeaned.groupBy("pickup_is_crz_zone").agg(
        correlation("trips_dev", "precipitation").alias("corr_precipitation"),
        correlation("trips_dev", "temperature_2m").alias("corr_temperature"),
        correlation("trips_dev", "snowfall").alias("corr_snowfall"),
    )


def _hourly_series(dataset: Dataset) -> DataFrame:
    # Flag trips before aggregating to shuffle only three keys per hour. Grouping by zone first would shuffle hundreds.
    return count_by_clock_hour(
        aggregate_trips(
            dataset.with_toll_flag(dataset.trips), "hour_no", "pickup_is_crz_zone"
        )
    )
