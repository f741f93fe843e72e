"""Hand-computed results for small synthetic datasets, each covering an edge case of a job's contract."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from flagfall.catalog import discover_jobs
from flagfall.settings import Settings
from tests import town
from tests.compare import assert_tables_equal, rows
from tests.town import file_of, weather_response, trip

JOBS = discover_jobs()
LN2 = math.log(2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on its own synthetic dataset."""

    def run_job(
        name: str, trips: list[dict], settings: Settings = Settings(), **tables
    ):
        return JOBS[name](
            spark,
            town.build_input_folder(tmp_path / name, trips, **tables),
            settings=settings,
        )

    return run_job


@pytest.fixture(scope="module")
def eve(spark, tmp_path_factory):
    """Return a job runner for six valid trips around the toll start (Saturday midnight) and two invalid trips."""
    late_arrival = {"source_file": file_of("2025-01")}
    trips = [
        trip("2025-01-04 23:59:59", 1.5, dolocationid=1, trip_distance=1.0),
        trip("2025-01-05 00:00", cbd_congestion_fee=0.75),
        trip("2025-01-05 00:00", cbd_congestion_fee=math.nan, total_amount=None),
        trip(
            "2025-01-05 00:30",
            40,
            pulocationid=3,
            dolocationid=1,
            trip_distance=17.0,
            total_amount=70.0,
        ),
        trip("2024-12-30 08:00", pulocationid=4, total_amount=-3.0, **late_arrival),
        trip(
            "2024-12-30 08:00",
            pulocationid=9,
            dolocationid=2,
            trip_distance=0.0,
            **late_arrival,
        ),
        trip(pulocationid=None),
        trip(pulocationid=3, fare_amount=-1.0),
    ]
    data_dir = town.build_input_folder(tmp_path_factory.mktemp("eve"), trips)
    return lambda name: JOBS[name](spark, data_dir)


EXPECTED_ORDERED = {
    "trips_by_hour": [(0, 3), (8, 2), (23, 1)],
    "trips_by_weekday": [(1, 3, "Sun"), (2, 2, "Mon"), (7, 1, "Sat")],
    "top_zones_by_trips": [
        ("SoHo", "Manhattan", 3),
        ("Hillside", "Bronx", 1),
        ("JFK Airport", "Queens", 1),
        (None, None, 1),
    ],
    "borough_revenue": [
        ("Queens", 70, 1),
        ("Manhattan", 25, 3),
        (None, 12.5, 1),
        ("Bronx", -3, 1),
    ],
    "average_distance": [
        (True, None, 4),
        (False, "Queens", 17),
        (False, "Bronx", 2),
        (False, "Manhattan", 1.67),
        (False, None, 0),
    ],
}
EXPECTED_UNORDERED = {
    "join_coverage": [("clean", 6, 1, 1, 5, 1), ("raw", 8, 2, 2, 5, 1)],
    "airport_trend": [(2025, 1, "2025-01", "JFK Airport", 1)],
    "outer_borough_trend": [
        (2024, 12, "2024-12", "Bronx", 1),
        (2025, 1, "2025-01", "Queens", 1),
    ],
    "pre_post_counts": [(False, 3), (True, 3)],
    "crz_monthly": [
        (2024, 12, "2024-12", None, 1, 12.5),
        (2024, 12, "2024-12", False, 1, -3),
        (2025, 1, "2025-01", False, 1, 70),
        (2025, 1, "2025-01", True, 3, 25),
    ],
    "crz_substitution": [(False, 1, 1.5, 1), (True, 7, 20, 3)],
    "crz_flow_monthly": [
        ("2024-12", "outside", 2, 0, 0),
        ("2025-01", "inbound", 1, 0, 0),
        ("2025-01", "outbound", 2, 1, 0.75),
        ("2025-01", "within", 1, 0, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_ordered_results_around_toll_start(eve, name):
    assert eve(name).collect() == EXPECTED_ORDERED[name]


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_unordered_results_around_toll_start(eve, name):
    assert rows(eve(name)) == EXPECTED_UNORDERED[name]


def test_crz_related_trips_match_on_pickup_or_dropoff(eve):
    assert rows(eve("crz_related_trips"), "pulocationid", "dolocationid") == [
        (1, 1),
        (1, 3),
        (1, 3),
        (3, 1),
    ]


def test_partition_audit_groups_by_pickup_month_and_flags_missing_months_as_small(eve):
    months = rows(eve("partition_audit"))
    assert len(months) == 41
    assert months[23:26] == [
        (2024, 12, 2, False, True, 2),
        (2025, 1, 4, False, True, 2),
        (2025, 2, 0, True, True, 2),
    ]


def test_lag_features_are_null_before_window_and_look_back_exactly_one_week(run):
    fares = {
        "2023-01-01 00:00": 6.0,
        "2023-01-01 01:00": 30.0,
        "2023-01-08 00:00": 50.0,
        "2023-01-08 01:00": 99.0,
    }
    lags_df = run(
        "zone_hour_lag_features",
        [trip(hour, fare_amount=fare) for hour, fare in fares.items()],
    )
    assert [row[3:] for row in rows(lags_df)] == [
        (None, None, None, None, None, None),
        (1, None, None, None, None, None),
        (0, 0, 1, 0, 2 / 168, 18),
        (1, 0, 1, 1 / 24, 2 / 168, 40),
    ]


def test_spatial_features_lag_neighbors_one_hour_and_bucket_dropoffs_by_dropoff_time(
    run,
):
    previous = [
        trip("2025-03-09 02:10", pulocationid=zone, dolocationid=4)
        for zone in (1, 1, 2, 3, 4)
    ]
    arriving = [
        trip("2025-03-09 00:30", minutes, dolocationid=2)
        for minutes in (89, 90, 149, 150)
    ]
    current = [trip("2025-03-09 03:00", pulocationid=zone) for zone in (2, 5)]
    features_df = (
        run("zone_hour_spatial_features", previous + arriving + current)
        .filter("hour(hr) = 3")
        .drop("hr")
    )
    assert rows(features_df) == [(2, 1, 2, 3, 2, 2), (5, 1, 0, 0, 0, 0)]


MARCH = Settings(start=date(2025, 3, 1), end=date(2025, 4, 1), last_zone=5)


def test_panel_includes_hour_skipped_by_dst(run):
    monthly_df = run(
        "zone_hour_panel", [trip("2025-03-09 02:30")] * 2 + [trip()], MARCH
    )
    assert rows(monthly_df)[:2] == [
        (1, 2025, 3, 744, 742, 3, 30, 2),
        (2, 2025, 3, 744, 744, 0, 0, 0),
    ]


def test_feature_table_extends_all_feature_groups_to_empty_hours(
    spark, tmp_path, out_dir
):
    trips = [
        trip(),
        trip(fare_amount=30.0),
        trip("2025-03-17 08:00"),
        trip("2025-03-01 08:00", fare_amount=1e18),
    ]
    data_dir = town.build_input_folder(
        tmp_path, [*trips, trip("2025-03-10 09:00", pulocationid=2)]
    )
    profile_df = JOBS["build_feature_table"](
        spark, data_dir, settings=MARCH, out_dir=out_dir
    )
    stored_df = spark.read.parquet(f"{out_dir}/features")
    for feature_group in ("lag", "context", "spatial"):
        expected_df = JOBS[f"zone_hour_{feature_group}_features"](
            spark, data_dir, settings=MARCH
        )
        assert_tables_equal(
            stored_df.filter("trips > 0").select(expected_df.columns).toArrow(),
            expected_df.toArrow(),
        )
    empty_hours_df = stored_df.filter(
        "pulocationid IN (1, 3) AND hr = TIMESTAMP_NTZ '2025-03-10 09:00:00'"
    )
    actual = rows(
        empty_hours_df,
        "pulocationid",
        "trips",
        "avg_fare",
        "lag_1h",
        "avg_fare_168h",
        "dropoffs_1h",
    )
    assert actual == [(1, 0, None, 2, 20, 0), (3, 0, None, 0, None, 2)]
    feature_stats = {row[1]: row[2:] for row in rows(profile_df)}
    assert len(feature_stats) == 20
    assert feature_stats["trips"] == (3720, 0, 5 / 3720, 7 / 5) and feature_stats[
        "snowfall"
    ] == (3720, 3720, None, None)
    assert feature_stats["lag_168h"][1] == 5 * 168 and feature_stats[
        "post_congestion_pricing"
    ][2:] == (1, 1)


def test_event_study_uses_december_baseline_and_requires_two_zones_for_std_error(run):
    trips = [
        trip("2024-12-10 08:00"),
        *[trip("2025-01-02 08:00")] * 3,
        trip("2025-01-10 08:00", pulocationid=2),
    ]
    months = rows(
        run("toll_event_study", trips).filter("months_from_toll BETWEEN -2 AND 0")
    )
    assert months == [
        ("2024-11", -2, approx(-LN2), None),
        ("2024-12", -1, 0, None),
        ("2025-01", 0, approx(LN2 - LN2 / 4), None),
    ]


def test_placebo_dates_exclude_post_toll_weeks_and_split_at_midnight(run):
    placebos = rows(
        run("toll_placebo_dates", [trip("2023-04-02 00:00"), trip("2025-01-05 00:00")])
    )
    assert placebos[:2] == [
        (date(2023, 4, 2), approx(LN2 / 92), None),
        (date(2023, 7, 2), approx(-LN2 / 26), None),
    ]


def test_matched_controls_break_ties_by_id_and_exclude_zones_adjacent_to_toll_area(run):
    pre_toll = [trip("2024-05-01 08:00", pulocationid=zone) for zone in (1, 2, 5)]
    assert rows(run("matched_control_zones", [*pre_toll, trip()])) == [
        (1, 1, 5, 0, approx(LN2 / 17)),
        (1, 2, 3, approx(LN2), approx(LN2 / 17 - LN2 / 24)),
        (1, 3, 4, approx(LN2), approx(LN2 / 17 - LN2 / 24)),
    ]


def test_baseline_errors_cross_month_boundary_and_include_empty_hours(run):
    scores_df = run(
        "forecast_baseline_backtest", [trip("2023-01-31 23:00")] * 4
    ).filter("year_month = '2023-02'")
    zone_hours = 263 * 28 * 24
    assert rows(scores_df.drop("year_month")) == [
        approx(
            (
                "four_week_mean",
                zone_hours,
                4 / zone_hours,
                math.sqrt(4 / zone_hours),
                4 / zone_hours,
            )
        ),
        approx(
            (
                "last_hour",
                zone_hours,
                4 / zone_hours,
                math.sqrt(16 / zone_hours),
                4 / zone_hours,
            )
        ),
        approx(
            (
                "last_week",
                zone_hours,
                4 / zone_hours,
                math.sqrt(16 / zone_hours),
                4 / zone_hours,
            )
        ),
    ]


def test_earnings_ranking_requires_five_positive_duration_trips_and_breaks_near_ties_by_id(
    run,
):
    trips = [
        trip(pulocationid=2),
        trip(pulocationid=3, fare_amount=8.0, tip_amount=2.000000001),
    ] * 5
    trips += [trip(fare_amount=99.0)] * 4 + [trip(minutes=0)]
    assert rows(run("zone_earnings_ranking", trips)) == [
        (False, 8, 1, 2, 5, 60),
        (False, 8, 2, 3, 5, approx(60)),
    ]


def test_recommendations_rank_steady_earnings_above_outlier_and_prefer_current_zone_on_ties(
    run,
):
    weekends = [
        trip(f"2025-03-{day:02d} 08:00", pulocationid=3)
        for day in (1, 2, 8, 9, 15, 16, 22, 23, 29, 30)
    ]
    recommendations_df = run(
        "recommend_next_zones",
        [*weekends, trip("2025-03-01 08:00", fare_amount=1000.0)],
        MARCH,
    )
    filtered_df = recommendations_df.filter(
        "current_zone = 2 AND is_weekend AND hour_of_day = 8"
    )
    assert [row[3:] for row in rows(filtered_df)] == [
        (1, 3, 10, 10),
        (2, 2, 0, 0),
        (3, 1, 100, 0),
    ]


def test_charge_audit_reconciles_totals_to_the_cent(run):
    trips = [
        trip(vendorid=1, tip_amount=2.5, extra=math.nan, total_amount=total)
        for total in (12.504, 13.0, None)
    ]
    assert rows(run("charge_total_audit", trips)) == [("2025-03", 1, 3, 1, 1, 0.5)]


def test_speeds_use_all_positive_duration_trips_including_outliers(run):
    within_crz = {"minutes": 60, "dolocationid": 1}
    pre_toll = [
        trip("2024-03-10 08:00", trip_distance=9.0, **within_crz),
        trip("2024-03-10 08:00", 0, dolocationid=1),
    ]
    post_toll = [trip(trip_distance=miles, **within_crz) for miles in (0.0, 9_999.0)]
    assert rows(run("toll_area_speed", [*pre_toll, *post_toll, trip()])) == [
        approx((True, 8, 3, 9, 4_999.5, 9, 99, 1000))
    ]


def test_route_mix_decomposes_change_into_mix_and_within_route_effects(run):
    pre_toll = [
        trip("2024-03-10 08:00", dolocationid=zone, trip_distance=miles)
        for zone, miles in ((1, 1.0), (3, 9.0))
    ]
    mix_df = run(
        "crz_route_mix",
        [*pre_toll, trip(trip_distance=11.0), trip(pulocationid=4, trip_distance=50.0)],
    )
    assert rows(mix_df) == [
        ("distance", 5, 11, 4.5, 1.5),
        ("fare", 10, 10, 0, 0),
        ("minutes", 10, 10, 0, 0),
    ]


def test_occupancy_interval_excludes_dropoff_time(run):
    intervals = [
        ("08:00", 30),
        ("08:30", 30),
        ("08:45", 0),
        ("07:30", 180),
        ("10:15", 5),
        ("10:15", 5),
    ]
    hourly_df = run(
        "occupied_cabs_by_hour",
        [trip(f"2025-03-10 {start}", minutes) for start, minutes in intervals],
    )
    actual = rows(hourly_df)
    assert len(actual) == 29_928
    assert [(hr.hour, *counts) for hr, *counts in actual if any(counts)] == [
        (7, 1, 1, 0.5),
        (8, 3, 2, 2),
        (9, 1, 1, 1),
        (10, 3, 3, approx(40 / 60)),
    ]


def test_occupancy_has_microsecond_precision_counts_duplicates_and_skips_incomplete_trips(
    run,
):
    adjacent = [trip("2025-03-10 08:00", 1), trip("2025-03-10 08:01", 59)]
    overlapping = [
        trip("2025-03-10 10:00:00.000001", 1),
        *[trip("2025-03-10 10:01", 0.25)] * 2,
    ]
    incomplete = [
        trip(**{name: None})
        for name in ("pulocationid", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    ]
    hourly_df = run(
        "occupied_cabs_by_hour",
        [*adjacent, *overlapping, *incomplete, trip("2026-05-31 23:30", 600)],
    )
    assert [(hr.hour, *counts) for hr, *counts in rows(hourly_df) if any(counts)] == [
        (8, 2, 1, 1),
        (10, 3, 3, approx(1.5 / 60)),
        (23, 1, 1, 0.5),
    ]


DAYS = [f"2025-03-0{day}T08:00" for day in range(1, 6)]
WEATHER = [
    weather_response(
        1, DAYS[:4], precipitation=[2.5, 2.4, 9, None], snowfall=[0, 0, 1, 1]
    ),
    weather_response(
        2,
        [DAYS[0], "never"],
        "2026-07-01",
        temperature_2m=[4],
        precipitation=[0],
        snowfall=[0],
    ),
]
INCREASING_DAILY_TRIPS = [
    trip(day) for count, day in enumerate(DAYS, 1) for _ in range(count)
] + [trip(DAYS[0], pulocationid=9)]


def test_demand_is_demeaned_after_joining_all_weather_readings(run):
    actual = rows(
        run("demeaned_demand", INCREASING_DAILY_TRIPS, weather_responses=WEATHER),
        "trips",
        "trips_dev",
    )
    assert actual == [
        (trip_count, approx(trip_count - 2.2)) for trip_count in (1, 1, 2, 3, 4)
    ]


def test_weather_is_classified_by_first_matching_category(run):
    actual = rows(
        run("severe_weather_demand", INCREASING_DAILY_TRIPS, weather_responses=WEATHER),
        "weather_kind",
        "avg_trips",
    )
    assert actual == [
        ("dry", 1),
        ("heavy_rain", 1),
        ("rain", 2),
        ("snow", 3),
        ("unknown", 4),
    ]


def test_weather_profile_counts_duplicate_and_unparseable_hours(run):
    profile = rows(run("weather_profile", [], weather_responses=WEATHER))
    assert profile == [
        (6, 4, datetime(2025, 3, 1, 8), datetime(2025, 3, 4, 8), 1, 5, 2, 1)
    ]


def test_weather_gap_ends_only_when_latest_reading_for_hour_is_complete(run):
    assert rows(run("weather_gap_report", [], MARCH, weather_responses=WEATHER)) == [
        (datetime(2025, 3, 1, 0), datetime(2025, 3, 1, 7), 8, 8, 8, 8),
        (datetime(2025, 3, 1, 9), datetime(2025, 3, 31, 23), 735, 735, 733, 732),
    ]
