"""Trip volume and revenue by pickup zone, borough and airport."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, expr, when

from flagfall.dataset import Dataset
from flagfall.functions.clock import year_month
from flagfall.functions.numeric import money_sum
from flagfall.plans.exploration.demand import count_by_month
from flagfall.schemas import MONTH_COLUMNS
from flagfall.settings import DEFAULTS, Settings

AIRPORTS = ("JFK Airport", "LaGuardia Airport", "Newark Airport")
COMPARED_BOROUGHS = ("Bronx", "Brooklyn")
TOP_ZONES = 10


def top_zones_by_trips(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten pickup zones by trip count."""
    return rank_zones(Dataset(spark, data_dir, settings).named_volumes(), "trips")


def top_zones_by_revenue(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten pickup zones by revenue."""
    return rank_zones(Dataset(spark, data_dir, settings).named_volumes(), "revenue")


def borough_revenue(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum revenue and trips per pickup borough, highest revenue first."""
    return revenue_by_borough(Dataset(spark, data_dir, settings).named_volumes())


def average_distance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean trip distance overall and then per pickup borough, longest first."""
    return distance_by_borough(Dataset(spark, data_dir, settings).named_volumes())


def airport_trend(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the monthly pickups at each airport."""
    return count_by_month(
        _filter_airports(
            Dataset(spark, data_dir, settings).named_volumes(*MONTH_COLUMNS)
        ),
        "pickup_zone_name",
    )


def airport_pivot(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot monthly pickup counts into one column per airport."""
    return pivot_airports(
        Dataset(spark, data_dir, settings).named_volumes(*MONTH_COLUMNS)
    )


def outer_borough_trend(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the monthly pickups in each borough, excluding the one that contains the toll area."""
    volumes = Dataset(spark, data_dir, settings).named_volumes(*MONTH_COLUMNS)
    return count_by_month(_filter_outer_boroughs(volumes, settings), "pickup_borough")


def outer_borough_pivot(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot monthly pickup counts for the Bronx and Brooklyn, to distinguish a long-term trend from a toll effect."""
    return pivot_outer_boroughs(
        Dataset(spark, data_dir, settings).named_volumes(*MONTH_COLUMNS), settings
    )


def rank_zones(volumes: DataFrame, measure: str) -> DataFrame:
    """Return the top zones by ``trips`` or ``revenue``, combining zone IDs with the same display name and borough."""
    zone_keys = ("pickup_zone_name", "pickup_borough")
    totals = volumes.groupBy(*zone_keys).agg(
        expr("sum(trips) AS trips"), money_sum("revenue")
    )
    ranked = totals.select(*zone_keys, measure).orderBy(
        desc_nulls_last(measure), *map(asc_nulls_last, zone_keys)
    )
    return ranked.limit(TOP_ZONES)


def revenue_by_borough(volumes: DataFrame) -> DataFrame:
    totals = volumes.groupBy("pickup_borough").agg(
        money_sum("revenue"), expr("sum(trips) AS trips")
    )
    return totals.orderBy(desc_nulls_last("revenue"), asc_nulls_last("pickup_borough"))


def distance_by_borough(volumes: DataFrame) -> DataFrame:
    rollup_rows = volumes.selectExpr(
        "stack(2, true, NULL, false, pickup_borough) AS (is_overall, pickup_borough)",
        "miles",
        "trips",
    )
    # A rollup returns no grand total for empty input, so seed the overall row explicitly.
    overall_seed = volumes.sparkSession.sql("SELECT true, string(NULL), 0D, 0L")
    return (
        rollup_rows.union(overall_seed)
        .groupBy("is_overall", "pickup_borough")
        .agg(
            expr("round(try_divide(sum(miles), sum(trips)), 2) AS avg_trip_distance_mi")
        )
        .orderBy(
            desc("is_overall"),
            desc_nulls_last("avg_trip_distance_mi"),
            asc_nulls_last("pickup_borough"),
        )
    )


def pivot_airports(volumes: DataFrame) -> DataFrame:
    return _pivot_months(_filter_airports(volumes), "pickup_zone_name", AIRPORTS)


def pivot_outer_boroughs(volumes: DataFrame, settings: Settings) -> DataFrame:
    return _pivot_months(
        _filter_outer_boroughs(volumes, settings), "pickup_borough", COMPARED_BOROUGHS
    )


def _filter_airports(volumes: DataFrame) -> DataFrame:
    return volumes.filter(col("pickup_zone_name").isin(*AIRPORTS))


def _filter_outer_boroughs(volumes: DataFrame, settings: Settings) -> DataFrame:
    return volumes.filter(col("pickup_borough") != settings.toll_borough)


def _pivot_months(volumes: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Pivot trip counts to one row per month and one column per value. Combinations with no trips are null."""
    pivot_exprs = [
        F.sum(when(col(column) == value, col("trips"))).alias(
            value.lower().replace(" ", "_")
        )
        for value in values
    ]
    return volumes.groupBy(year_month()).agg(*pivot_exprs).orderBy("year_month")
