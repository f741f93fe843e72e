"""Defaults for missing values, and the calendar and zone columns of the processed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.functions.clock import (
    MICROS_PER_MINUTE,
    elapsed_micros,
    hour_number,
    is_weekend,
    midnight_literal,
    local_to_utc,
)
from flagfall.operators.joins import join_zones
from flagfall.schemas import DROPOFF, PICKUP, PROCESSED_TYPES
from flagfall.settings import Settings

# Nulls default to one passenger, the "unknown" codes and zero fees.
FILL_DEFAULTS = {
    "passenger_count": 1.0,
    "ratecodeid": 99.0,
    "store_and_fwd_flag": "U",
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
}


def enrich_clean_trips(
    trips: DataFrame,
    lookup: DataFrame,
    flags: DataFrame,
    settings: Settings,
    *extra_cols: str,
) -> DataFrame:
    """Enrich clean trips to the processed table schema, followed by ``extra_cols``. No rows are added or dropped."""
    return (
        trips.fillna(FILL_DEFAULTS)
        .transform(with_calendar, settings)
        .transform(with_utc_times, settings)
        .transform(with_zone_names, lookup, settings)
        .transform(with_toll_flag, flags, settings)
        .selectExpr(*PROCESSED_TYPES, *extra_cols)
    )


def with_calendar(trips: DataFrame, settings: Settings) -> DataFrame:
    """Add the local pickup hour, weekday (Sunday is 1), year and month, plus weekend and toll period flags."""
    return trips.withColumns(
        {
            "pickup_hour": expr(f"hour({PICKUP})"),
            "pickup_weekday": expr(f"dayofweek({PICKUP})"),
            "pickup_is_weekend": is_weekend(PICKUP),
            "post_congestion_pricing": expr(
                f"{PICKUP} >= {midnight_literal(settings.toll_start)}"
            ),
            "pickup_year": expr(f"year({PICKUP})"),
            "pickup_month": expr(f"month({PICKUP})"),
        }
    )


def with_utc_times(trips: DataFrame, settings: Settings) -> DataFrame:
    """Add the pickup and dropoff timestamps converted to UTC."""
    return trips.withColumns(
        {
            f"{name}_utc": local_to_utc(
                name, settings.time_zone, settings.start, settings.end
            )
            for name in (PICKUP, DROPOFF)
        }
    )


def with_timing(trips: DataFrame) -> DataFrame:
    """Add the pickup date, hour number and trip duration, which analyses need but the table does not store."""
    duration_micros = elapsed_micros(PICKUP, DROPOFF)
    return trips.withColumns(
        {
            "pickup_date": expr(f"date({PICKUP})"),
            "hour_no": hour_number(PICKUP),
            "trip_micros": duration_micros,
            "trip_minutes": duration_micros / MICROS_PER_MINUTE,
        }
    )


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode trips into pickup and dropoff rows (``is_pickup``, ``zone``, ``time``), so one scan can count both."""
    return trips.selectExpr("*", "explode(array(true, false)) AS is_pickup").selectExpr(
        "*",
        "IF(is_pickup, pulocationid, dolocationid) AS zone",
        f"IF(is_pickup, {PICKUP}, {DROPOFF}) AS time",
    )


def with_zone_names(
    rows: DataFrame, lookup: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``pickup_borough`` and ``pickup_zone_name``, null for zones missing from the lookup."""
    zone_names = lookup.selectExpr(
        "locationid AS pulocationid",
        "borough AS pickup_borough",
        "zone_name AS pickup_zone_name",
    )
    return join_zones(rows, zone_names, settings)


def with_toll_flag(
    rows: DataFrame, flags: DataFrame, settings: Settings, end: str = "pickup"
) -> DataFrame:
    """Add ``pickup_is_crz_zone`` or ``dropoff_is_crz_zone``, null for zones with no geometry."""
    join_key = {"pickup": "pulocationid", "dropoff": "dolocationid"}[end]
    zone_flags = flags.selectExpr(
        f"pulocationid AS {join_key}", f"is_crz_zone AS {end}_is_crz_zone"
    )
    return join_zones(rows, zone_flags, settings, on=join_key)
