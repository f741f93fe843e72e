import logging
import math
from datetime import datetime

import pytest

from flagfall.plans.etl.cleaning import clean_trips, quarantine_rejected_trips
from flagfall.plans.etl.processed import enrich_trips, trips_sql_preview
from flagfall.plans.quality.accounting import (
    fill_value_profile,
    reconcile_monthly_counts,
    violation_report,
)
from flagfall.plans.weather.demand import hourly_demand
from flagfall.schemas import DROPOFF, PICKUP, PROCESSED_TYPES
from tests import town
from tests.compare import rows
from tests.town import file_of, trip

VALID_TRIPS = [
    trip(pulocationid=1, dolocationid=263),
    trip(fare_amount=0.0, trip_distance=0.0, minutes=0),
    trip(fare_amount=math.nan, trip_distance=math.nan),
    trip("2023-01-01 00:00"),
    trip("2026-05-31 23:59:59.999999"),
    trip(total_amount=None),
]
INVALID_TRIPS = [
    trip(pulocationid=0),
    trip(pulocationid=None, dolocationid=264),
    trip(pulocationid=265, fare_amount=-0.01),
    trip(trip_distance=-0.01),
    trip(minutes=-1 / 60),
    trip("2022-12-31 23:59:59"),
    trip("2026-06-01 00:00"),
    trip(fare_amount=None),
    trip(**{DROPOFF: None}),
]


@pytest.fixture(scope="module")
def borderline(tmp_path_factory):
    indexed_trips = [
        record | {"vendorid": i} for i, record in enumerate(VALID_TRIPS + INVALID_TRIPS)
    ]
    return town.build_input_folder(
        tmp_path_factory.mktemp("borderline"), indexed_trips + indexed_trips[:1]
    )


def test_cleaning_keeps_boundary_values_and_duplicates(spark, borderline, caplog):
    with caplog.at_level(logging.INFO, "flagfall"):
        valid_df = clean_trips(spark, borderline)
    assert rows(valid_df, "vendorid") == [
        (0,),
        *((i,) for i in range(len(VALID_TRIPS))),
    ]
    assert "16 trips before cleaning, 7 after" in caplog.text
    assert "invalid_zone: 3 (18.750%)" in caplog.text


def test_quarantines_rejected_trips_with_violation_flags(spark, borderline, out_dir):
    rejected_df = quarantine_rejected_trips(spark, borderline, out_dir=out_dir)
    flags = [
        row[1:]
        for row in rows(rejected_df, "vendorid", "invalid_zone", "negative_fare")
    ]
    assert flags == [(True, False)] * 2 + [(True, True)] + [(False, False)] * 4 + [
        (False, None),
        (False, False),
    ]


def test_violation_report_counts_trip_under_each_violated_rule(spark, borderline):
    assert dict(rows(violation_report(spark, borderline), "measure", "row_count")) == {
        "invalid_zone": 3,
        "negative_fare": 1,
        "negative_distance": 1,
        "dropoff_before_pickup": 1,
        "bad_timestamp": 2,
        "any_rule": 7,
        "undecided": 2,
        "kept": 7,
        "total": 16,
    }


def test_cleaning_keeps_nan_when_parquet_statistics_are_all_negative(spark, tmp_path):
    trips = [
        trip(fare_amount=-1.0, trip_distance=-1.0),
        trip(fare_amount=math.nan, trip_distance=math.nan),
    ]
    assert clean_trips(spark, town.build_input_folder(tmp_path, trips)).count() == 1


def test_reconciliation_counts_late_rows_and_rows_from_unrecognized_files(
    spark, tmp_path
):
    march_file = file_of("2025-03")
    trips = [
        trip(),
        trip(fare_amount=-1.0),
        trip("2025-02-01 08:00", source_file=march_file),
        trip(source_file="copy"),
    ]
    counts_df = reconcile_monthly_counts(
        spark, town.build_input_folder(tmp_path, trips)
    ).filter("file_rows + partition_rows > 0")
    assert rows(counts_df) == [
        ("2025-02", 0, 0, 0, 1, 1, None),
        ("2025-03", 3, 1, 1, 1, 2, 33.33),
    ]


def test_defaults_replace_null_and_nan_but_not_empty_strings(spark, tmp_path):
    data_dir = town.build_input_folder(
        tmp_path,
        [trip(airport_fee=math.nan), trip(store_and_fwd_flag="", passenger_count=0)],
    )
    filled = rows(
        enrich_trips(spark, data_dir),
        "store_and_fwd_flag",
        "passenger_count",
        "ratecodeid",
        "airport_fee",
    )
    assert filled == [("", 0, 99, 0), ("U", 1, 99, 0)]


def test_mode_breaks_ties_by_smallest_value(spark, tmp_path):
    trips = [
        trip(passenger_count=2, store_and_fwd_flag="n"),
        trip(passenger_count=1, store_and_fwd_flag="Y"),
        trip(),
    ]
    profile = {
        row[0]: row[1:]
        for row in rows(
            fill_value_profile(spark, town.build_input_folder(tmp_path, trips))
        )
    }
    assert profile["passenger_count"] == (1, 2, 1.0, None, 1)
    assert profile["store_and_fwd_flag"] == (1, 2, None, "Y", 1)
    assert profile["airport_fee"] == (3, 0, None, None, 0)


@pytest.mark.parametrize("session_zone", ["America/New_York", "Asia/Kathmandu"])
def test_dst_transitions_use_earlier_offset_in_any_session_timezone(
    spark, tmp_path, session_zone
):
    local_to_utc = {
        "2024-03-10 01:59:59": "2024-03-10 06:59:59",
        "2024-03-10 02:30": "2024-03-10 07:30",
        "2024-03-10 03:00": "2024-03-10 07:00",
        "2024-11-03 01:30": "2024-11-03 05:30",
        "2024-11-03 02:00": "2024-11-03 07:00",
    }
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", session_zone)
    data_dir = town.build_input_folder(
        tmp_path,
        [trip(local, **{DROPOFF: datetime(2031, 7, 1)}) for local in local_to_utc],
    )
    expected = [
        (datetime.fromisoformat(local), datetime.fromisoformat(utc))
        for local, utc in local_to_utc.items()
    ]
    enriched = rows(
        enrich_trips(session, data_dir), PICKUP, f"{PICKUP}_utc", f"{DROPOFF}_utc"
    )
    assert enriched == [(*times, datetime(2031, 7, 1, 4)) for times in expected]
    local_hours = [(local.replace(minute=0, second=0),) for local, _ in expected]
    assert rows(hourly_demand(session, data_dir), "hr") == local_hours


def test_enrichment_starts_toll_at_local_midnight_and_keeps_unmatched_trips(
    spark, tmp_path, caplog
):
    data_dir = town.build_input_folder(
        tmp_path,
        [trip("2025-01-04 23:59:59"), trip("2025-01-05 00:00", pulocationid=99)],
    )
    with caplog.at_level(logging.INFO, "flagfall"):
        enriched_df = enrich_trips(spark, data_dir)
    calendar_columns = (
        "post_congestion_pricing",
        "pickup_weekday",
        "pickup_is_weekend",
    )
    actual = rows(
        enriched_df, *calendar_columns, "pickup_zone_name", "pickup_is_crz_zone"
    )
    assert actual == [(False, 7, True, "SoHo", True), (True, 1, True, None, None)]
    assert "1 trips get no borough, and 1 no toll-area flag" in caplog.text


def test_preview_registers_view_of_all_trips(spark, tmp_path):
    preview_df = trips_sql_preview(
        spark, town.build_input_folder(tmp_path, [trip()] * 12)
    )
    assert rows(preview_df, "pickup_zone_name", "row_count") == [("SoHo", 12)] * 10
    assert dict(spark.sql("SELECT * FROM trips").dtypes) == PROCESSED_TYPES
