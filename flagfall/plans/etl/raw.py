"""Select and load the raw monthly files in the study window."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from flagfall.schemas import PICKUP
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.inputs import open_inputs
from flagfall.sources.listing import file_month, select_study_files

log = logging.getLogger(__name__)


def study_window_files(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the raw directory, flag the trip files in the study window, and report the window's end date."""
    listing = open_inputs(spark, data_dir).listing()
    study_settings = select_study_files(listing, settings).settings
    return listing.withColumn("file_month", file_month()).selectExpr(
        "file_name",
        "file_month",
        f"(file_month >= DATE '{study_settings.start}') IS TRUE AS in_window",
        f"DATE '{study_settings.last_month}' AS latest_month",
        f"DATE '{study_settings.end}' AS window_end",
    )


def load_raw_trips(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the study's trip files into one DataFrame with a unified schema, without cleaning."""
    inputs = open_inputs(spark, data_dir)
    files = select_study_files(inputs.listing(), settings).names
    trips = inputs.raw_trips(files)
    if log.isEnabledFor(logging.INFO):
        count, min_pickup, max_pickup = trips.selectExpr(
            "count(*)", f"min({PICKUP})", f"max({PICKUP})"
        ).first()
        log.info(
            "Loaded %d trips from %d files, picked up from %s to %s",
            count,
            len(files),
            min_pickup,
            max_pickup,
        )
    return trips


def raw_file_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each of the study's files as loaded, including empty files.

    The sums cover columns whose type, name or presence varies by file, so a column lost to schema drift shows as null.
    """
    inputs = open_inputs(spark, data_dir)
    listing = inputs.listing()
    files = select_study_files(listing, settings).names
    profiles = (
        inputs.raw_trips(files)
        .groupBy(expr("source_file AS file_name"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"min({PICKUP}) AS first_pickup"),
            expr(f"max({PICKUP}) AS last_pickup"),
            expr("sum(passenger_count) AS passengers"),
            expr("sum(airport_fee) AS airport_fees"),
            expr("sum(cbd_congestion_fee) AS congestion_fees"),
        )
    )
    file_names = listing.select("file_name").filter(col("file_name").isin(files))
    return file_names.join(profiles, "file_name", "left").fillna({"row_count": 0})
