"""Trip demand by hour, weekday and month.

In this module and its siblings, each job aggregates trips into volumes and passes them to a transformation that builds
the result. The full report computes the volumes once and reuses them across the same transformations.
"""

from pyspark.sql import DataFrame, SparkSession

from flagfall.dataset import Dataset
from flagfall.functions.clock import year_month
from flagfall.operators.volumes import roll_up_volumes
from flagfall.schemas import MONTH_COLUMNS
from flagfall.settings import DEFAULTS, Settings


def trips_by_hour(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count trips by hour of day."""
    return count_by_hour(Dataset(spark, data_dir, settings).volumes("pickup_hour"))


def trips_by_weekday(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count trips by day of week, starting with Sunday."""
    return count_by_weekday(
        Dataset(spark, data_dir, settings).volumes("pickup_weekday")
    )


def monthly_trend(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count trips by month, omitting months with no trips."""
    return count_by_month(Dataset(spark, data_dir, settings).volumes(*MONTH_COLUMNS))


def count_by_hour(volumes: DataFrame) -> DataFrame:
    return (
        roll_up_volumes(volumes, "pickup_hour")
        .select("pickup_hour", "trips")
        .orderBy("pickup_hour")
    )


def count_by_weekday(volumes: DataFrame) -> DataFrame:
    name_expr = "elt(pickup_weekday, 'Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat') AS weekday_name"
    return (
        roll_up_volumes(volumes, "pickup_weekday")
        .selectExpr("pickup_weekday", "trips", name_expr)
        .orderBy("pickup_weekday")
    )


def count_by_month(volumes: DataFrame, *keys: str) -> DataFrame:
    """Count trips by month and ``keys``, in chronological order, with a ``year_month`` label."""
    return (
        roll_up_volumes(volumes, *MONTH_COLUMNS, *keys)
        .select(*MONTH_COLUMNS, year_month(), *keys, "trips")
        .orderBy(*MONTH_COLUMNS, *keys)
    )
