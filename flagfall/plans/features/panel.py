"""Dense feature table with one row for every zone and hour in the study window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.frames import union_all
from flagfall.functions.clock import first_hour, hour_start
from flagfall.operators.grids import expand_by_values, zone_ids
from flagfall.schemas import MONTH_COLUMNS
from flagfall.settings import DEFAULTS, Settings


def zone_hour_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``zone_hours``, including hours with no trips, then read it back and summarize by zone and month."""
    panel = build_dense_panel(
        Dataset(spark, data_dir, settings).volumes("pulocationid", "hour_no"), settings
    )
    saved_panel = storage.replace_table(
        panel, f"{storage.output_folder(spark, out_dir)}/zone_hours", MONTH_COLUMNS
    )
    return saved_panel.groupBy("pulocationid", *MONTH_COLUMNS).agg(
        expr("count(*) AS hour_count"),
        expr("count_if(trips = 0) AS empty_hours"),
        expr("sum(trips) AS trips"),
        expr("sum(fare_total) AS fare_total"),
        expr("max(trips) AS peak_trips"),
    )


def build_dense_panel(volumes: DataFrame, settings: Settings) -> DataFrame:
    """Zero-fill missing hours in zone-hour volumes, range-partitioning by month and zone to balance tasks.

    To avoid shuffling empty hours, one placeholder per zone and day is shuffled with the observed hours and only then
    exploded into 24 rows.
    """
    day_start_hours = range(first_hour(settings.start), first_hour(settings.end), 24)
    placeholders = expand_by_values(
        zone_ids(volumes.sparkSession, settings), "hour_no", day_start_hours
    )
    observed_hours = volumes.selectExpr(
        "pulocationid", "hour_no", "struct(hour_no, struct(trips, fares)) AS entry"
    )
    zone_days = (
        union_all(observed_hours, placeholders)
        .withColumn("hr", hour_start())
        .selectExpr(
            "*",
            "year(hr) AS pickup_year",
            "month(hr) AS pickup_month",
            "hour_no div 24 AS day_no",
        )
        .repartitionByRange(settings.months, *MONTH_COLUMNS, "pulocationid")
        .groupBy(*MONTH_COLUMNS, "pulocationid", "day_no")
        .agg(expr("map_from_entries(collect_list(entry)) AS occupied"))
        .sortWithinPartitions(*MONTH_COLUMNS, "pulocationid", "day_no")
    )
    return (
        zone_days.selectExpr(
            "*", "explode(sequence(24 * day_no, 24 * day_no + 23)) AS hour_no"
        )
        .withColumns({"hr": hour_start(), "cell": expr("occupied[hour_no]")})
        .selectExpr(
            "pulocationid",
            "hr",
            "coalesce(cell.trips, 0) AS trips",
            "coalesce(cell.fares, 0) AS fare_total",
            "cell.fares / cell.trips AS avg_fare",
            *MONTH_COLUMNS,
        )
    )
