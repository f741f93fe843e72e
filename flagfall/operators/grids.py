"""Dense grids of zones and periods, for zero-filling combinations that have no data."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.settings import Settings


def zone_ids(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return one row per valid zone ID, as ``pulocationid``."""
    return spark.range(1, settings.last_zone + 1, numPartitions=1).toDF("pulocationid")


def expand_by_values(df: DataFrame, output_col: str, values: range) -> DataFrame:
    """Explode each row into one row per element of ``values``, stored in ``output_col``."""
    if not values:
        return df.selectExpr("*", f"0 AS {output_col}").limit(0)
    return df.selectExpr(
        "*",
        f"explode(sequence({values[0]}, {values[-1]}, {values.step})) AS {output_col}",
    )


def expand_by_months(df: DataFrame, settings: Settings) -> DataFrame:
    """Explode each row into one row per study month, adding ``month_start``, ``pickup_year`` and ``pickup_month``."""
    months = f"sequence(DATE '{settings.start}', DATE '{settings.last_month}', INTERVAL 1 MONTH)"
    return df.selectExpr("*", f"explode({months}) AS month_start").selectExpr(
        "*", "year(month_start) AS pickup_year", "month(month_start) AS pickup_month"
    )


def study_months(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return one row per month in the study window."""
    return expand_by_months(spark.range(1, numPartitions=1), settings).drop("id")
