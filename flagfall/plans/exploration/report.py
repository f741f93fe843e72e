"""Build the full exploration report from a single scan of the trips table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.frames import literal_table, union_all
from flagfall.operators.context import with_time_features
from flagfall.operators.joins import broadcast_if_within_limit
from flagfall.operators.volumes import volume_aggregates
from flagfall.plans.exploration import demand, places, toll
from flagfall.plans.weather import demand as weather
from flagfall.schemas import MONTH_COLUMNS, ZONE_NAME_COLUMNS
from flagfall.settings import DEFAULTS, Settings, add_months


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the thirteen report tables to ``exploration`` and return each table's row count and trip total."""
    tables = exploration_tables(Dataset(spark, data_dir, settings))
    saved_tables = storage.replace_tables(
        tables, f"{storage.output_folder(spark, out_dir)}/exploration"
    )
    count_inputs = [
        _select_count_columns(name, table) for name, table in saved_tables.items()
    ]
    table_names = literal_table(
        spark, [(name,) for name in saved_tables], "table_name string"
    )
    return (
        union_all(table_names, *count_inputs)
        .groupBy("table_name")
        .agg(expr("count(is_row) AS row_count"), expr("sum(trips) AS trips_total"))
    )


def analyze_stored_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the report tables and a ``daily_summary`` of demand, revenue and weather, using only stored tables.

    Reads the upstream ``trips``, ``zone_flags`` and ``weather`` tables from ``data_dir`` unless ``settings`` overrides
    their paths. No raw input is read, and all stored months are included regardless of the configured date range.
    """
    resolved_settings = replace(
        settings,
        trips_path=settings.trips_path or f"{data_dir}/trips",
        zone_flags_path=settings.zone_flags_path or f"{data_dir}/zone_flags",
        weather_path=settings.weather_path or f"{data_dir}/weather",
    )
    data = Dataset(spark, data_dir, _with_full_date_range(spark, resolved_settings))
    folder = storage.output_folder(spark, out_dir)
    summary, _ = storage.run_concurrently(
        spark,
        lambda: storage.replace_table(daily_summary(data), f"{folder}/daily_summary"),
        lambda: storage.replace_tables(
            exploration_tables(data), f"{folder}/exploration"
        ),
    )
    return summary


def daily_summary(data: Dataset) -> DataFrame:
    """Aggregate trips and revenue by date, pickup borough and both toll-area flags, then join the daily weather."""
    settings = data.settings
    daily_weather = data.weather.groupBy(
        expr("date(weather_datetime) AS pickup_date")
    ).agg(
        expr("min(temperature_2m) AS min_temperature"),
        expr("max(temperature_2m) AS max_temperature"),
        expr("avg(precipitation) AS avg_precipitation"),
        expr("avg(snowfall) AS avg_snowfall"),
    )
    study_weather = daily_weather.filter(
        f"pickup_date >= DATE '{settings.start}' AND pickup_date < DATE '{settings.end}'"
    )
    return (
        data.with_zone_names(data.with_both_toll_flags(data.trips))
        .groupBy(
            "pickup_date", "pickup_borough", "pickup_is_crz_zone", "dropoff_is_crz_zone"
        )
        .agg(expr("count(*) AS trips"), expr("round(sum(total_amount), 2) AS revenue"))
        .join(
            broadcast_if_within_limit(study_weather, settings.days),
            "pickup_date",
            "left",
        )
    )


def exploration_tables(data: Dataset) -> dict[str, DataFrame]:
    """Return the report DataFrames keyed by table name."""
    settings = data.settings
    by_hour, by_zone = _hourly_and_zone_month_volumes(data.materialize_zone_flags())
    demeaned = weather.demean_with_weather(
        weather.count_by_clock_hour(by_hour), data.weather
    )
    return {
        "weather_correlation": weather.correlate_with_weather(demeaned),
        "trips_by_hour": demand.count_by_hour(by_hour),
        "trips_by_weekday": demand.count_by_weekday(by_hour),
        "monthly_trend": demand.count_by_month(by_zone),
        "top_zones_by_trips": places.rank_zones(by_zone, "trips"),
        "top_zones_by_revenue": places.rank_zones(by_zone, "revenue"),
        "borough_revenue": places.revenue_by_borough(by_zone),
        "average_distance": places.distance_by_borough(by_zone),
        "airport_pivot": places.pivot_airports(by_zone),
        "outer_borough_pivot": places.pivot_outer_boroughs(by_zone, settings),
        "crz_baseline_index": toll.index_volumes_by_crz_flag(by_zone, settings),
        "boundary_index": toll.index_boundary_zone_volumes(
            by_zone, data.zone_flags, settings
        ),
        "crz_substitution": toll.compare_crz_related_trips(by_zone),
    }


def _with_full_date_range(spark: SparkSession, settings: Settings) -> Settings:
    partitions = spark.read.schema("pickup_year int, pickup_month int").parquet(
        settings.trips_path
    )
    month_expr = "make_date(pickup_year, pickup_month, 1)"
    first_month, last_month = (
        partitions.distinct()
        .selectExpr(f"min({month_expr})", f"max({month_expr})")
        .first()
    )
    return (
        settings
        if first_month is None
        else replace(settings, start=first_month, end=add_months(last_month, 1))
    )


def _select_count_columns(table_name: str, df: DataFrame) -> DataFrame:
    trips_expr = "trips" if "trips" in df.columns else "bigint(NULL) AS trips"
    return df.selectExpr(f"'{table_name}' AS table_name", "true AS is_row", trips_expr)


def _hourly_and_zone_month_volumes(data: Dataset) -> tuple[DataFrame, DataFrame]:
    """Compute hourly and zone-month volumes in one scan. Both are far smaller than volumes at zone-hour grain."""
    hour_keys = ["hour_no", "pickup_is_crz_zone"]
    zone_keys = [
        "pulocationid",
        *MONTH_COLUMNS,
        "post_congestion_pricing",
        "pickup_is_crz_zone",
        "dropoff_is_crz_zone",
    ]
    zone_keys += data.stored(*ZONE_NAME_COLUMNS)
    grouped = data.with_both_toll_flags(data.trips).groupingSets(
        [hour_keys, zone_keys], "hour_no", *zone_keys
    )
    volumes = storage.materialize(
        data.with_zone_names(grouped.agg(*volume_aggregates()))
    )
    by_hour = with_time_features(
        volumes.filter("hour_no IS NOT NULL")
    ).withColumnRenamed("hour_of_day", "pickup_hour")
    return by_hour, volumes.filter("hour_no IS NULL")
