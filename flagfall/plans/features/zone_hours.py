"""Zone-hour features: lag, context and spatial features for hours with trips, and a combined table for all hours.

Trips are aggregated to one row per zone and hour before any window or join. This avoids skew: each zone's window
partition holds at most one row per hour of the study, regardless of its trip volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, month, year

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.functions.clock import first_hour, hour_number, hour_start, year_month
from flagfall.operators.context import join_hours
from flagfall.operators.enrichment import explode_trip_endpoints, with_zone_names
from flagfall.operators.grids import expand_by_values, zone_ids
from flagfall.operators.joins import join_zones, spread
from flagfall.operators.trailing import trailing_sum
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.weather import MEASURES

# Lookback in hours for each lag feature.
_LAGS = {
    "lag_1h": 1,
    "lag_24h": 24,
    "lag_168h": 168,
    "mean_24h": 24,
    "mean_168h": 168,
    "avg_fare_168h": 168,
}
_CONTEXT_FEATURES = (
    "avg_fare",
    "hour_of_day",
    "pickup_weekday",
    "post_congestion_pricing",
    "is_holiday",
    "pickup_borough",
    "crz_overlap_fraction",
    *MEASURES,
)
_SPATIAL_FEATURES = ("neighbor_trips_1h", "neighbor_peak_1h", "dropoffs_1h")
_ZONE_WINDOW_SPEC = "PARTITION BY pulocationid ORDER BY hour_no"


def zone_hour_lag_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute lagged demand and fares per zone. A feature is null if its lookback starts before the study window."""
    cells = Dataset(spark, data_dir, settings).volumes("pulocationid", "hour_no")
    # Recompute the sum for each row so that an outlier or NaN fare only affects the following week.
    weekly_fares_sql = f"sum(fares) OVER ({_ZONE_WINDOW_SPEC} RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING)"
    lagged = _with_lags(
        spread(cells, "pulocationid", settings.last_zone), weekly_fares_sql, settings
    )
    return lagged.select("pulocationid", hour_start().alias("hr"), "trips", *_LAGS)


def zone_hour_context_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each zone-hour with calendar, holiday, toll, zone and weather attributes."""
    data = Dataset(spark, data_dir, settings)
    return _with_context(data.named_volumes("hour_no"), data).select(
        "pulocationid", "hr", "trips", *_CONTEXT_FEATURES
    )


def zone_hour_spatial_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the previous hour's pickups in adjacent zones and dropoffs in the zone itself."""
    data = Dataset(spark, data_dir, settings)
    borders = _neighbors_by_zone(data)
    cells = _with_neighbor_count(
        _aggregate_zone_hour_activity(data, borders).filter("trips > 0"),
        borders,
        settings,
    )
    return cells.select(
        "pulocationid",
        hour_start().alias("hr"),
        "trips",
        "neighbor_count",
        *_SPATIAL_FEATURES,
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``features`` with all features for every zone-hour and return a monthly profile of the saved table."""
    data = Dataset(spark, data_dir, settings)
    borders = storage.materialize(_neighbors_by_zone(data))
    hours = range(first_hour(settings.start), first_hour(settings.end))
    grid = expand_by_values(
        spread(zone_ids(spark, settings), "pulocationid", settings.last_zone),
        "hour_no",
        hours,
    )
    filled = grid.join(
        _aggregate_zone_hour_activity(data, borders),
        ["pulocationid", "hour_no"],
        "left",
    ).fillna(0, ["trips", *_SPATIAL_FEATURES])
    cells = spread(filled, "pulocationid", settings.last_zone)
    # On a dense grid, weekly fares are the sum of 14 half-day subtotals, much cheaper per row than summing 168 hours.
    half_day_sums = cells.withColumn(
        "half", F.expr(f"sum(fares) OVER ({_ZONE_WINDOW_SPEC} ROWS 11 PRECEDING)")
    )
    weekly_fares_sql = " + ".join(
        f"nvl(lag(half, {lag}) OVER ({_ZONE_WINDOW_SPEC}), 0)"
        for lag in range(1, 168, 12)
    )
    features = (
        _with_lags(half_day_sums, weekly_fares_sql, settings)
        .transform(with_zone_names, data.zone_lookup, settings)
        .transform(_with_context, data)
        .transform(_with_neighbor_count, borders, settings)
        .select(
            "pulocationid",
            "hr",
            "trips",
            *_LAGS,
            *_CONTEXT_FEATURES,
            "neighbor_count",
            *_SPATIAL_FEATURES,
        )
    )
    return profile_features(
        storage.replace_table(
            features, f"{storage.output_folder(spark, out_dir)}/features"
        )
    )


def profile_features(features: DataFrame) -> DataFrame:
    """Return the row count, null count, mean and trip-weighted mean of each numeric feature by month."""
    profile_exprs = [
        f"""struct(
            '{name}' AS feature_name,
            count(*) AS row_count,
            count(*) - count({name}) AS null_count,
            try_divide(sum(double({name})), count({name})) AS mean_value,
            try_divide(sum(trips * double({name})), sum(nvl2({name}, trips, 0))) AS trip_weighted_mean)"""
        for name in features.drop("pulocationid", "hr", "pickup_borough").columns
    ]
    by_month = features.groupBy(
        year("hr").alias("pickup_year"), month("hr").alias("pickup_month")
    )
    return by_month.agg(
        F.expr(f"array({', '.join(profile_exprs)}) AS profiles")
    ).select(year_month(), inline("profiles"))


def _with_lags(
    cells: DataFrame, weekly_fares_sql: str, settings: Settings
) -> DataFrame:
    """Add the lag features. ``weekly_fares_sql`` sums the fares over the 168 hours preceding each row."""
    exprs = {
        "avg_fare_168h": f"try_divide({weekly_fares_sql}, {trailing_sum('trips', _ZONE_WINDOW_SPEC, 168)})"
    }
    for hours in (1, 24, 168):
        lag_window = (
            f"{_ZONE_WINDOW_SPEC} RANGE BETWEEN {hours} PRECEDING AND {hours} PRECEDING"
        )
        exprs[f"lag_{hours}h"] = f"coalesce(sum(trips) OVER ({lag_window}), 0)"
        exprs[f"mean_{hours}h"] = (
            f"{trailing_sum('trips', _ZONE_WINDOW_SPEC, hours)} / {hours}"
        )
    start = first_hour(settings.start)
    return cells.withColumns(
        {
            name: F.expr(f"IF(hour_no >= {start + lookback}, {exprs[name]}, NULL)")
            for name, lookback in _LAGS.items()
        }
    )


def _with_context(cells: DataFrame, data: Dataset) -> DataFrame:
    enriched = join_hours(
        join_zones(cells, data.zone_flags, data.settings), data.hours, data.settings
    )
    return enriched.withColumn("avg_fare", F.expr("try_divide(fares, trips)"))


def _neighbors_by_zone(data: Dataset) -> DataFrame:
    is_valid = f"neighbor_id BETWEEN 1 AND {data.settings.last_zone}"
    return data.adjacency.groupBy(F.expr("locationid AS zone")).agg(
        F.expr("count(*) AS neighbor_count"),
        F.expr(f"collect_list(neighbor_id) FILTER (WHERE {is_valid}) AS neighbors"),
    )


def _with_neighbor_count(
    cells: DataFrame, borders: DataFrame, settings: Settings
) -> DataFrame:
    counts = borders.selectExpr("zone AS pulocationid", "neighbor_count")
    return join_zones(cells, counts, settings).fillna({"neighbor_count": 0})


def _aggregate_zone_hour_activity(data: Dataset, borders: DataFrame) -> DataFrame:
    """Aggregate ``trips``, ``fares`` and spatial features for zone-hours with pickups or nearby prior-hour activity.

    Pickups and dropoffs are counted in a single scan. Each zone-hour's counts are then exploded to their target rows:
    itself, the same zone's next hour and each neighbor's next hour. This avoids a self-join on the large table.
    """
    cells = (
        explode_trip_endpoints(data.trips)
        .groupBy("zone", hour_number("time").alias("hour_no"))
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
            F.expr("sum(fare_amount) FILTER (WHERE is_pickup) AS fares"),
        )
    )
    contributions = (
        join_zones(cells, borders, data.settings, on="zone")
        .selectExpr(
            "*",
            "posexplode(array(zone, zone) || coalesce(neighbors, array())) AS (place, pulocationid)",
        )
        .selectExpr(
            "*",
            "place = 0 AS to_self",
            "place = 1 AS to_next_hour",
            "place > 1 AS to_neighbor",
        )
        .filter("IF(to_next_hour, dropoffs, pickups) > 0")
    )
    agg_exprs = {
        "trips": "sum(IF(to_self, pickups, 0))",
        "fares": "sum(IF(to_self, fares, NULL))",
        "neighbor_trips_1h": "sum(IF(to_neighbor, pickups, 0))",
        "neighbor_peak_1h": "max(IF(to_neighbor, pickups, 0))",
        "dropoffs_1h": "sum(IF(to_next_hour, dropoffs, 0))",
    }
    return contributions.groupBy(
        "pulocationid", F.expr("IF(to_self, hour_no, hour_no + 1) AS hour_no")
    ).agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
