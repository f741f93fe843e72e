"""Jobs that build and maintain the hourly weather table from saved API responses."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, last_day, year

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.operators.context import hourly_weather
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.inputs import open_inputs
from flagfall.sources.listing import file_month
from flagfall.sources.upsert import upsert
from flagfall.sources.weather import (
    MEASURES,
    RECENCY_COLUMNS,
    hourly_readings,
    is_valid_response,
)

log = logging.getLogger(__name__)


def ingest_weather(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``weather`` table with the hourly readings from all valid responses.

    Overlapping responses produce duplicate hours. Stored rows include the recency columns. Invalid responses are
    listed in ``unusable_weather_responses``.
    """
    responses = open_inputs(spark, data_dir).weather_responses()
    folder = storage.output_folder(spark, out_dir)
    tables = {
        "weather": hourly_readings(responses),
        "unusable_weather_responses": responses.filter(~is_valid_response()).drop(
            "response_json"
        ),
    }
    readings, invalid_responses = storage.replace_tables(tables, folder).values()
    if invalid_count := invalid_responses.count():
        log.warning(
            "%d weather responses are not usable; see %s/unusable_weather_responses",
            invalid_count,
            folder,
        )
    weather = readings.drop(*RECENCY_COLUMNS)
    log.info("The weather table has %s", _format_row(profile_weather(weather).first()))
    return weather


def weather_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the weather table's row count, time range and null counts before it is joined to trips."""
    return profile_weather(Dataset(spark, data_dir, settings).weather)


def profile_weather(weather: DataFrame) -> DataFrame:
    return weather.selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT weather_datetime) AS distinct_hours",
        "min(weather_datetime) AS first_hour",
        "max(weather_datetime) AS last_hour",
        "count_if(weather_datetime IS NULL) AS null_datetime",
        "count_if(temperature_2m IS NULL) AS null_temperature",
        "count_if(precipitation IS NULL) AS null_precipitation",
        "count_if(snowfall IS NULL) AS null_snowfall",
    )


def upsert_weather(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the responses into ``current_weather``, keeping the most recently fetched reading for each hour."""
    return merge_responses(
        open_inputs(spark, data_dir).weather_responses(),
        storage.output_folder(spark, out_dir),
    )


def merge_responses(responses: DataFrame, out_dir: str) -> DataFrame:
    """Upsert a batch of responses and return the stored table.

    Stored rows keep their recency columns, so the merge is idempotent and batches may arrive out of order.
    """
    path = f"{out_dir}/current_weather"
    readings = hourly_readings(responses).filter("weather_datetime IS NOT NULL")
    updates = readings.withColumn("year", year("weather_datetime"))
    upsert(updates, path, ["weather_datetime"], RECENCY_COLUMNS, "year")
    stored = storage.read_or_empty(
        responses.sparkSession, path, updates.schema.toNullable().toDDL()
    )
    return stored.select("weather_datetime", *MEASURES, "response_id")


def weather_year_chunks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the trip files' date range into yearly weather requests and flag those that have a valid response."""
    inputs = open_inputs(spark, data_dir)
    first_day = f"DATE '{settings.start}'"
    chunks = (
        inputs.listing()
        .agg(last_day(F.max(file_month())).alias("last_day"))
        .filter(f"last_day >= {first_day}")
        .selectExpr(
            "last_day",
            f"explode(sequence({settings.start.year}, year(last_day))) AS chunk_year",
        )
        .selectExpr(
            "chunk_year",
            f"greatest(make_date(chunk_year, 1, 1), {first_day}) AS chunk_start",
            "least(make_date(chunk_year, 12, 31), last_day) AS chunk_end",
        )
    )
    response_stats = (
        inputs.weather_responses()
        .groupBy(expr("start_date AS chunk_start"), expr("end_date AS chunk_end"))
        .agg(
            expr("count(*) AS responses"),
            bool_or(is_valid_response()).alias("answered"),
        )
    )
    return chunks.join(response_stats, ["chunk_start", "chunk_end"], "left").selectExpr(
        *chunks.columns,
        "coalesce(responses, 0) AS responses",
        "answered IS TRUE AS answered",
    )


def weather_gap_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the hour ranges in the study window whose latest readings are missing or incomplete, for backfilling.

    Uses gaps-and-islands: within a consecutive range, ``hour_no`` minus its rank among the missing hours is constant.
    Ranges are computed per year, since requests do not cross year boundaries either.
    """
    return (
        hourly_weather(Dataset(spark, data_dir, settings).weather, settings)
        .filter(" OR ".join(f"{name} IS NULL" for name in MEASURES))
        .selectExpr(
            "*",
            "hour_no - row_number() OVER (PARTITION BY year(hr) ORDER BY hour_no) AS run",
        )
        .groupBy(year("hr").alias("year"), "run")
        .agg(
            expr("min(hr) AS first_hour"),
            expr("max(hr) AS last_hour"),
            expr("count(*) AS hour_count"),
            *(expr(f"count_if({name} IS NULL) AS without_{name}") for name in MEASURES),
        )
        .drop("year", "run")
    )


def _format_row(row: Row) -> str:
    return ", ".join(
        f"{name} {value}" for name, value in row.asDict().items() if value is not None
    )
