"""Descriptive pre- and post-toll comparisons for the toll area. See ``plans.impact`` for causal estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall.dataset import Dataset
from flagfall.frames import literal_table, union_all
from flagfall.functions.clock import year_month
from flagfall.functions.numeric import money_sum, percent
from flagfall.operators.graphs import hops_from_seeds
from flagfall.operators.joins import join_zones
from flagfall.operators.volumes import roll_up_volumes
from flagfall.operators.zones import edge_zones
from flagfall.schemas import DROPOFF, MONTH_COLUMNS, PICKUP
from flagfall.settings import DEFAULTS, Settings

_TOUCHES_TOLL_AREA = "pickup_is_crz_zone OR dropoff_is_crz_zone"


def pre_post_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the trips picked up before and after the start of the toll."""
    period_column = "post_congestion_pricing"
    return (
        Dataset(spark, data_dir, settings)
        .volumes(period_column)
        .select(period_column, "trips")
    )


def crz_monthly(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum monthly trips and revenue for pickups inside and outside the toll area."""
    volumes = Dataset(spark, data_dir, settings).flagged_volumes(*MONTH_COLUMNS)
    return _monthly_totals_by_crz_flag(volumes).orderBy(
        *MONTH_COLUMNS, "pickup_is_crz_zone"
    )


def crz_baseline_index(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Index monthly trips and revenue inside and outside the toll area to their means before the toll start year."""
    return index_volumes_by_crz_flag(
        Dataset(spark, data_dir, settings).flagged_volumes(*MONTH_COLUMNS), settings
    )


def boundary_index(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Index monthly pickups in boundary zones to their mean before the toll start year, to test for displacement."""
    data = Dataset(spark, data_dir, settings)
    return index_boundary_zone_volumes(
        data.volumes("pulocationid", *MONTH_COLUMNS), data.zone_flags, settings
    )


def crz_related_trips(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the trips that start or end in the toll area."""
    data = Dataset(spark, data_dir, settings)
    crz_trips = data.with_both_toll_flags(data.trips).filter(_TOUCHES_TOLL_AREA)
    return crz_trips.selectExpr(
        PICKUP,
        DROPOFF,
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "post_congestion_pricing",
        "pickup_is_crz_zone",
        "dropoff_is_crz_zone",
    )


def crz_substitution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare pre- and post-toll distance and duration for trips that start or end in the toll area."""
    data = Dataset(spark, data_dir, settings)
    routes = data.flagged_volumes("dolocationid", "post_congestion_pricing")
    return compare_crz_related_trips(data.with_toll_flag(routes, "dropoff"))


def crz_route_mix(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose the change in mean distance, duration and fare into route-mix and within-route effects.

    Applies the Kitagawa (1955) decomposition to trips that start or end in the toll area. For example, fewer trips on
    short routes raise the mean through ``mix_change`` even if no route gets longer. A route missing from one period
    has zero weight in that period and uses its mean from the other.
    """
    data = Dataset(spark, data_dir, settings)
    routes = data.with_toll_flag(
        data.flagged_volumes("dolocationid", "post_congestion_pricing"), "dropoff"
    )
    outcomes = routes.filter(_TOUCHES_TOLL_AREA).selectExpr(
        "*",
        "stack(3, 'distance', miles, 'minutes', minutes, 'fare', fares) AS (outcome, total)",
    )
    route_stats = outcomes.groupBy("outcome", "pulocationid", "dolocationid").agg(
        expr("sum(IF(post_congestion_pricing, 0, trips)) AS n0"),
        expr("sum(IF(post_congestion_pricing, trips, 0)) AS n1"),
        expr("min_by(total / trips, post_congestion_pricing) AS m0"),
        expr("max_by(total / trips, post_congestion_pricing) AS m1"),
    )

    def weighted_mean(weight: str, value: str) -> str:
        return f"try_divide(sum({weight} * ({value})) FILTER (WHERE {weight} > 0), sum({weight}))"

    outcome_names = literal_table(
        spark, [("distance",), ("minutes",), ("fare",)], "outcome string"
    )
    return (
        union_all(route_stats, outcome_names)
        .groupBy("outcome")
        .agg(
            expr(f"{weighted_mean('n0', 'm0')} AS mean_before"),
            expr(f"{weighted_mean('n1', 'm1')} AS mean_after"),
            expr(
                f"({weighted_mean('n1', 'm0 + m1')} - {weighted_mean('n0', 'm0 + m1')}) / 2 AS mix_change"
            ),
            expr(
                f"({weighted_mean('n1', 'm1 - m0')} + {weighted_mean('n0', 'm1 - m0')}) / 2 AS within_change"
            ),
        )
    )


def crz_flow_monthly(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate monthly counts and toll charges for trips into, out of, within and outside the toll area."""
    data = Dataset(spark, data_dir, settings)
    flow = expr("""
        CASE WHEN pickup_is_crz_zone AND dropoff_is_crz_zone THEN 'within'
             WHEN pickup_is_crz_zone THEN 'outbound'
             WHEN dropoff_is_crz_zone THEN 'inbound'
             ELSE 'outside'
        END AS flow
    """)
    return (
        data.with_both_toll_flags(data.trips)
        .withColumn("fee", expr("coalesce(nanvl(cbd_congestion_fee, 0), 0)"))
        .groupBy(*MONTH_COLUMNS, flow)
        .agg(
            expr("count(*) AS trips"),
            expr("count_if(fee > 0) AS charged_trips"),
            expr("round(sum(fee), 2) AS fee_total"),
        )
        .select(year_month(), "flow", "trips", "charged_trips", "fee_total")
    )


def toll_area_speed(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare pre- and post-toll speed by hour of day, for trips with both ends inside or both outside the toll area.

    Includes all clean trips with a positive duration. ``mph`` is total miles divided by total hours and is sensitive
    to outliers. ``typical_mph`` uses the mean of ln(1 + speed) for robustness and is the basis for ``change_percent``.
    """
    data = Dataset(spark, data_dir, settings)
    speed_templates = {
        "mph": "60 * sum(trip_distance) {period} / sum(trip_minutes) {period}",
        "typical_mph": "expm1(avg(log1p(60 * trip_distance / trip_minutes)) {period})",
    }
    period_filters = {
        "before": "NOT post_congestion_pricing",
        "after": "post_congestion_pricing",
    }
    measures = [
        expr(template.format(period=f"FILTER (WHERE {predicate})")).alias(
            f"{name}_{period}"
        )
        for name, template in speed_templates.items()
        for period, predicate in period_filters.items()
    ]
    return (
        data.with_both_toll_flags(data.trips.filter("trip_micros > 0"))
        .filter("pickup_is_crz_zone = dropoff_is_crz_zone")
        .groupBy(expr("pickup_is_crz_zone AS in_toll_area"), "pickup_hour")
        .agg(expr("count(*) AS trips"), *measures)
        .withColumn(
            "change_percent",
            percent("typical_mph_after - typical_mph_before", "typical_mph_before"),
        )
    )


def displacement_by_ring(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare pre- and post-toll daily pickups by hop distance from the toll area in the zone adjacency graph.

    Ring 0 is the toll area itself, and ring -1 contains unreachable zones, such as islands.
    """
    data = Dataset(spark, data_dir, settings)
    rings = hops_from_seeds(
        data.zone_flags.selectExpr("pulocationid AS node", "is_crz_zone AS is_seed"),
        data.adjacency.selectExpr("locationid AS source", "neighbor_id AS target"),
    ).selectExpr("node AS pulocationid", "coalesce(hops, -1) AS ring")
    pickups = data.trips.groupBy("pulocationid").agg(
        expr("count_if(NOT post_congestion_pricing) AS trips_before"),
        expr("count_if(post_congestion_pricing) AS trips_after"),
    )
    daily_index = percent(
        f"trips_after * {settings.days_before_toll}",
        f"trips_before * {settings.days_after_toll}",
    )
    return (
        rings.join(pickups, "pulocationid", "left")
        .groupBy("ring")
        .agg(
            expr("count(*) AS zones"),
            expr("coalesce(sum(trips_before), 0) AS trips_before"),
            expr("coalesce(sum(trips_after), 0) AS trips_after"),
        )
        .withColumn("daily_index", daily_index)
    )


def index_volumes_by_crz_flag(volumes: DataFrame, settings: Settings) -> DataFrame:
    """Index monthly trips and revenue inside and outside the toll area to their baselines.

    Expects volumes by month and ``pickup_is_crz_zone``. Groups with no baseline month are dropped.
    """
    monthly = _monthly_totals_by_crz_flag(volumes).filter(
        "pickup_is_crz_zone IS NOT NULL"
    )
    indexed = _index_to_baseline(
        monthly, "pickup_is_crz_zone", ("trips", "revenue"), settings
    )
    return indexed.filter("trips_baseline IS NOT NULL").orderBy(
        *MONTH_COLUMNS, "pickup_is_crz_zone"
    )


def index_boundary_zone_volumes(
    volumes: DataFrame, zone_flags: DataFrame, settings: Settings
) -> DataFrame:
    """Index monthly pickups in the toll area's boundary zones to their baseline.

    Expects volumes by month and ``pulocationid``. The index is null if there is no baseline month.
    """
    monthly = roll_up_volumes(
        edge_zones(join_zones(volumes, zone_flags, settings)),
        *MONTH_COLUMNS,
        "is_crz_zone",
    )
    indexed = _index_to_baseline(monthly, "is_crz_zone", ["trips"], settings)
    return indexed.select(*MONTH_COLUMNS, year_month(), "trips", "trips_index").orderBy(
        *MONTH_COLUMNS
    )


def compare_crz_related_trips(volumes: DataFrame) -> DataFrame:
    """Compute mean distance, mean duration and count per toll period for trips that start or end in the toll area.

    Expects volumes by ``post_congestion_pricing`` and the pickup and dropoff toll-area flags.
    """
    return roll_up_volumes(
        volumes.filter(_TOUCHES_TOLL_AREA), "post_congestion_pricing"
    ).selectExpr(
        "post_congestion_pricing",
        "round(miles / trips, 3) AS avg_distance_mi",
        "round(minutes / trips, 2) AS avg_duration_min",
        "trips",
    )


def _monthly_totals_by_crz_flag(volumes: DataFrame) -> DataFrame:
    totals = volumes.groupBy(*MONTH_COLUMNS, "pickup_is_crz_zone").agg(
        expr("sum(trips) AS trips"), money_sum("revenue")
    )
    return totals.select(
        *MONTH_COLUMNS, year_month(), "pickup_is_crz_zone", "trips", "revenue"
    )


def _index_to_baseline(
    monthly: DataFrame, group_key: str, measures: Sequence[str], settings: Settings
) -> DataFrame:
    """Add each measure's baseline (the group's monthly mean before the toll start year) and index (baseline = 100)."""
    is_baseline = f"pickup_year < {settings.toll_start.year}"
    baselines = [
        f"avg(IF({is_baseline}, {name}, NULL)) OVER (PARTITION BY {group_key}) AS {name}_baseline"
        for name in measures
    ]
    index_columns = {
        f"{name}_index": percent(name, f"{name}_baseline") for name in measures
    }
    return monthly.selectExpr("*", *baselines).withColumns(index_columns)
