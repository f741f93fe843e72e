"""Identify trip files in the raw folder listing and select those in the study window."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flagfall.settings import Settings, add_months

LISTING_SCHEMA = (
    "file_name string, footer array<struct<column_name string, column_type string>>"
)
TRIP_FILE_PATTERN = r"yellow_tripdata_([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet"


def file_month(name_expr: str = "file_name") -> Column:
    """Parse the month start date from a trip file name. Null unless the whole name matches the pattern."""
    return expr(
        rf"try_cast(regexp_extract({name_expr}, r'\A{TRIP_FILE_PATTERN}\z', 1) AS date)"
    )


def trip_files(listing: DataFrame) -> DataFrame:
    """Filter the listing to trip files and add ``file_month``. There is at most one row per month."""
    return listing.withColumn("file_month", file_month()).filter(
        "file_month IS NOT NULL"
    )


@dataclass(frozen=True)
class StudyFiles:
    """Trip file names from the study start onward, with settings whose window runs through the latest file's month."""

    names: list[str]
    settings: Settings


def select_study_files(listing: DataFrame, settings: Settings) -> StudyFiles:
    """Select the study's files by name. Raises ``FileNotFoundError`` if there are none."""
    selected_files = trip_files(listing).filter(
        f"file_month >= DATE '{settings.start}'"
    )
    month_by_file: dict[str, date] = dict(
        selected_files.select("file_name", "file_month").collect()
    )
    if not month_by_file:
        raise FileNotFoundError(
            f"There is no trip file for {settings.start:%Y-%m} or later"
        )
    return StudyFiles(
        sorted(month_by_file),
        replace(settings, end=add_months(max(month_by_file.values()), 1)),
    )
