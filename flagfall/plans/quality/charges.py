"""Audits of charges on clean trips: detect and quantify errors that the cleaning rules do not catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, month, year

from flagfall.dataset import Dataset
from flagfall.functions.clock import year_month
from flagfall.functions.numeric import percent
from flagfall.operators.cleaning import filter_clean
from flagfall.schemas import CHARGE_COLUMNS, DROPOFF, MONTH_COLUMNS, PICKUP
from flagfall.settings import DEFAULTS, Settings

# Composite key that identifies a trip. Fares are compared by absolute value.
_TRIP_KEY = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "fare_amount",
)


def phantom_trip_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much duplicate records and voided trips inflate each month's clean trip count and fares.

    A meter voids a trip by writing a reversal record with negative amounts. Cleaning drops the reversal but keeps the
    original and any duplicates. Records are grouped by trip key instead of joined, so partial aggregation reduces
    heavily duplicated trips before the shuffle.
    """
    raw_trips = Dataset(spark, data_dir, settings).raw_trips
    normalized_trips = raw_trips.withColumns(
        {"is_void": expr("fare_amount < 0"), "fare_amount": F.abs("fare_amount")}
    )
    counts_by_trip = (
        filter_clean(normalized_trips, settings)
        .groupBy(*_TRIP_KEY)
        .agg(
            expr("count_if(NOT is_void) AS copies"),
            expr("int(bool_or(is_void)) AS voided"),
        )
        .filter("copies > 0")
    )
    return (
        counts_by_trip.groupBy(
            year(PICKUP).alias("pickup_year"), month(PICKUP).alias("pickup_month")
        )
        .agg(
            expr("sum(copies) AS trips"),
            expr("sum(copies - 1) AS repeated_trips"),
            expr("sum(voided) AS voided_trips"),
            expr(
                "sum(IF(copies > 1 OR voided = 1, (copies - 1 + voided) * fare_amount, 0)) AS phantom_fares"
            ),
        )
        .select(
            year_month(),
            "trips",
            "repeated_trips",
            "voided_trips",
            percent("repeated_trips + voided_trips", "trips").alias("phantom_percent"),
            F.round("phantom_fares", 2).alias("phantom_fares"),
        )
    )


def charge_total_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the trips whose total does not match the sum of their charges, per month and meter vendor.

    Revenue is reported from the total, so a vendor that starts or stops including a surcharge creates a spurious trend.
    """
    charges_sum = " + ".join(
        f"coalesce(nanvl({charge}, 0), 0)" for charge in CHARGE_COLUMNS
    )
    return (
        Dataset(spark, data_dir, settings)
        .trips.withColumn(
            "gap_cents",
            expr(f"rint(100 * (nanvl(total_amount, NULL) - ({charges_sum})))"),
        )
        .groupBy(*MONTH_COLUMNS, "vendorid")
        .agg(
            expr("count(*) AS trips"),
            expr("count_if(gap_cents IS NULL) AS without_total"),
            expr("count_if(gap_cents != 0) AS mismatched"),
            expr("sum(gap_cents) / 100 AS total_minus_charges"),
        )
        .select(
            year_month(),
            "vendorid",
            "trips",
            "without_total",
            "mismatched",
            "total_minus_charges",
        )
    )


def toll_charge_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each zone's toll-area flag against the tolls actually charged.

    A trip that ends outside the toll area should generally be charged only if it starts inside. If most such trips
    contradict a zone's flag, either its geometry is wrong or its usual routes pass through the toll area.
    """
    data = Dataset(spark, data_dir, settings)
    route_counts = (
        data.trips.filter("post_congestion_pricing")
        .groupBy("pulocationid", "dolocationid")
        .agg(
            expr("count(*) AS trips"),
            expr("count_if(nanvl(cbd_congestion_fee, 0) > 0) AS charged_trips"),
        )
    )
    return (
        data.with_both_toll_flags(route_counts)
        .filter("NOT dropoff_is_crz_zone")
        .groupBy("pulocationid", "pickup_is_crz_zone")
        .agg(expr("sum(trips) AS trips"), expr("sum(charged_trips) AS charged_trips"))
        .withColumn("charged_percent", percent("charged_trips", "trips"))
        .withColumn("agrees", expr("pickup_is_crz_zone = (charged_percent > 50)"))
    )
