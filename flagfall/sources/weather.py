"""Read and parse saved responses from the hourly weather API."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall.functions.json_text import parse_json_object

MEASURES = ("temperature_2m", "precipitation", "snowfall")

# Sort key for deduplicating overlapping responses: the reading with the highest values is the latest.
RECENCY_COLUMNS = ("fetched_at", "response_id", "position")


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.json`` files in a folder as a table of responses.

    The fetch time is inferred from a file's modification time, and the requested dates from its first and last hour.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.json").selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "xxhash64(substring_index(path, '/', -1)) AS response_id",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.001' SECOND * unix_millis(modificationTime) AS fetched_at",
        "string(content) AS response_json",
    )
    date_columns = {
        "start_date": expr("try_cast(array_min(hourly.time) AS date)"),
        "end_date": expr("try_cast(array_max(hourly.time) AS date)"),
    }
    return (
        files.withColumn("hourly", _parse_hourly_arrays())
        .withColumns(date_columns)
        .drop("hourly")
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of ``hourly_readings`` output."""
    measures = ", ".join(f"{name} double" for name in MEASURES)
    schema = f"weather_datetime timestamp_ntz, {measures}, fetched_at timestamp_ntz, response_id bigint, position int"
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select("weather_datetime", *MEASURES, *RECENCY_COLUMNS)
    )


def is_valid_response() -> Column:
    """Check that ``response_json`` is complete, valid JSON with an array of hours. False for failed API calls."""
    return _parse_hourly_arrays()["time"].isNotNull()


def hourly_readings(responses: DataFrame) -> DataFrame:
    """Explode valid responses to one row per hour, with ``RECENCY_COLUMNS``. Overlapping hours are not deduplicated."""
    parsed = responses.withColumn("hourly", _parse_hourly_arrays(*MEASURES))
    arrays = parsed.selectExpr(
        "*",
        *(
            f"coalesce(hourly.{name}, array()) AS {name}"
            for name in ("time", *MEASURES)
        ),
    )
    readings_expr = f"slice(arrays_zip(time, {', '.join(MEASURES)}), 1, size(time))"
    exploded = arrays.selectExpr(
        "fetched_at",
        "response_id",
        f"posexplode({readings_expr}) AS (position, reading)",
    )
    return exploded.selectExpr(
        r"try_cast(regexp_substr(reading.time, r'\A\d{4}-\d\d-\d\dT\d\d:\d\d\z') AS timestamp_ntz) AS weather_datetime",
        *(f"try_cast(reading.{name} AS double) AS {name}" for name in MEASURES),
        *RECENCY_COLUMNS,
    )


def _parse_hourly_arrays(*measures: str) -> Column:
    """Parse the parallel hourly arrays as strings, so that one malformed value does not null out its whole array."""
    array_fields = ", ".join(f"{name}: array<string>" for name in ("time", *measures))
    return parse_json_object("response_json", f"hourly: struct<{array_fields}>")[
        "hourly"
    ]
