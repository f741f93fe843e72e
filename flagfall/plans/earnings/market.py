"""Optimizer inputs other than the forecasts: cab cost parameters, candidate moves and typical ride statistics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.dataset import Dataset
from flagfall.functions.clock import midnight_literal
from flagfall.functions.numeric import finite_or_null
from flagfall.operators.grids import expand_by_values, zone_ids
from flagfall.operators.medians import log_bucket_sql
from flagfall.plans.earnings.reposition import LEG_SECONDS, travel_times
from flagfall.plans.forecast.history import History, day_part
from flagfall.schemas import DROPOFF, PICKUP

# Smoothing prior: each zone gets this many pseudo-rides at the citywide mean for the same day part.
_PRIOR_RIDES = 10

# Per-ride metrics, log-scaled or bounded to [0, 1] so that their means are robust to outliers from meter faults.
_RIDE_MEASURES = {
    "log_minutes": "log1p(trip_minutes)",
    "log_miles": "log1p(trip_distance)",
    "tip_share": "try_divide(greatest(tip_amount, 0), fare_amount + greatest(tip_amount, 0))",
}


@dataclass(frozen=True)
class CabEconomics:
    """Operating costs and owner preferences that cannot be derived from the trip records.

    Attributes:
        cost_per_mile: Fuel and wear in dollars, with or without a passenger.
        empty_speed_mph: Speed used to convert empty driving time to miles.
        toll_entry_cost: Cost of entering the toll area empty. Passengers pay the toll on their own trips.
        border_minutes: Fallback drive time to an adjacent zone when no path of observed routes exists.
        caution: Weight of the pessimistic valuation in the ranking, from 0 to 1.
    """

    cost_per_mile: float = 0.6
    empty_speed_mph: float = 12.0
    toll_entry_cost: float = 0.0
    border_minutes: float = 10.0
    caution: float = 0.3


def market_totals(data: Dataset) -> DataFrame:
    """Aggregate trips at four grains in one scan, with ``earlier`` separating the last month from prior months.

    The grains are pickups by hour (rows with an ``hour_no``), pickups and dropoffs by day part (``hired_in``,
    ``freed_in``), and routes by duration ``bucket``.
    """
    trips = data.trips.withColumns(
        {
            "earlier": expr(f"{PICKUP} < {midnight_literal(data.settings.last_month)}"),
            "hired_in": day_part(PICKUP),
            "freed_in": day_part(DROPOFF),
            "bucket": expr(log_bucket_sql(LEG_SECONDS)),
            **{
                name: finite_or_null(measure)
                for name, measure in _RIDE_MEASURES.items()
            },
        }
    )
    grains = [
        ["earlier", "pulocationid", "hour_no"],
        ["earlier", "pulocationid", "hired_in"],
        ["earlier", "dolocationid", "freed_in"],
        ["earlier", "pulocationid", "dolocationid", "bucket"],
    ]
    return trips.groupingSets(
        grains, *dict.fromkeys(key for grain in grains for key in grain)
    ).agg(
        expr("count(*) AS trips"),
        expr("sum(fare_amount) AS fares"),
        *(expr(f"count(*) * avg({name}) AS {name}") for name in _RIDE_MEASURES),
    )


def possible_moves(data: Dataset, totals: DataFrame) -> DataFrame:
    """Return each zone's candidate moves: stay, cross to an adjacent zone, or drive to any zone reachable by routes.

    ``route_minutes`` is computed from trips before the last month. It is null for adjacent zones with no observed path.
    """
    settings = data.settings
    join_keys = ["current_zone", "target_zone"]
    buckets = totals.filter("earlier AND bucket IS NOT NULL").selectExpr(
        "pulocationid AS source", "dolocationid AS target", "bucket", "trips AS size"
    )
    adjacent_zones = data.adjacency.selectExpr(
        "locationid AS current_zone", "neighbor_id AS target_zone"
    )
    valid_zones_filter = " AND ".join(
        f"{key} BETWEEN 1 AND {settings.last_zone}" for key in join_keys
    )
    drive_times = (
        travel_times(
            data.trips.filter(f"{PICKUP} < {midnight_literal(settings.last_month)}"),
            settings,
            buckets,
        )
        .selectExpr(
            "from_zone AS current_zone",
            "to_zone AS target_zone",
            "travel_seconds / 60 AS route_minutes",
        )
        .join(adjacent_zones.filter(valid_zones_filter), join_keys, "full")
    )
    stay_moves = zone_ids(data.spark, settings).selectExpr(
        "pulocationid", "pulocationid", "0D"
    )
    routes = drive_times.union(stay_moves).selectExpr(
        "*", "current_zone AS pulocationid", "target_zone AS dolocationid"
    )
    return data.with_both_toll_flags(routes).selectExpr(
        *drive_times.columns,
        "dropoff_is_crz_zone IS TRUE AND pickup_is_crz_zone IS NOT TRUE AS enters_toll_area",
    )


def typical_rides(totals: DataFrame, history: History) -> DataFrame:
    """Compute typical ``ride_minutes``, ``ride_miles`` and ``tip_rate``, plus two hourly rates, per zone and day part.

    ``rivals`` estimates competing cabs as the zone's dropoffs in excess of its pickups. ``usual_pickups`` is smoothed,
    so it is never zero.
    """
    pickups = totals.filter("earlier AND hired_in IS NOT NULL").selectExpr(
        "pulocationid", "hired_in AS day_part", "trips AS hired", *_RIDE_MEASURES
    )
    dropoffs = totals.filter("earlier AND freed_in IS NOT NULL").selectExpr(
        "dolocationid AS pulocationid", "freed_in AS day_part", "trips AS freed"
    )
    join_keys = ["pulocationid", "day_part"]
    hour_counts = history.hours.groupBy("day_part").agg(expr("count(*) AS occurrences"))
    city_pickup_share = "city_hired / sum(city_hired) OVER (PARTITION BY pulocationid)"
    return (
        expand_by_values(
            hour_counts, "pulocationid", range(1, history.settings.last_zone + 1)
        )
        .join(pickups, join_keys, "left")
        .join(dropoffs, join_keys, "left")
        .fillna(0)
        .selectExpr(
            "*", "greatest(sum(hired) OVER (PARTITION BY day_part), 1) AS city_hired"
        )
        .withColumns({name: expr(_smoothed_ride_mean(name)) for name in _RIDE_MEASURES})
        .selectExpr(
            *join_keys,
            "expm1(log_minutes) AS ride_minutes",
            "expm1(log_miles) AS ride_miles",
            "coalesce(try_divide(tip_share, 1 - tip_share), 0) AS tip_rate",
            "greatest(freed - hired, 0) / occurrences AS rivals",
            f"(hired + {_PRIOR_RIDES} * {city_pickup_share}) / occurrences AS usual_pickups",
        )
    )


def _smoothed_ride_mean(total_col: str) -> str:
    city_mean = f"sum({total_col}) OVER (PARTITION BY day_part) / city_hired"
    return f"({total_col} + {_PRIOR_RIDES} * {city_mean}) / (hired + {_PRIOR_RIDES})"
