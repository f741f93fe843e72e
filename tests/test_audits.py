from flagfall.plans.quality.charges import phantom_trip_audit, toll_charge_audit
from flagfall.plans.quality.deliveries import late_arrival_profile, reissue_changes
from tests import town
from tests.compare import rows
from tests.town import file_of, trip


def test_phantom_audit_deduplicates_and_excludes_voided_trips(spark, tmp_path):
    duplicates = [trip("2025-03-01 08:00")] * 3
    voided = [trip("2025-03-02 08:00", fare_amount=fare) for fare in (7.0, -7.0)]
    unrelated = [trip("2025-03-03 08:00", fare_amount=fare) for fare in (9.0, -8.0)]
    audit_df = phantom_trip_audit(
        spark, town.build_input_folder(tmp_path, duplicates + voided + unrelated)
    )
    assert rows(audit_df) == [("2025-03", 5, 2, 1, 60.0, 27.0)]


def test_toll_audit_flags_charged_zone_outside_toll_area(spark, tmp_path):
    charged_trips = [
        trip(pulocationid=zone, cbd_congestion_fee=0.75) for zone in (1, 2)
    ]
    other_trips = [
        trip(pulocationid=4),
        trip(pulocationid=4, dolocationid=1, cbd_congestion_fee=0.75),
    ]
    audit_df = toll_charge_audit(
        spark, town.build_input_folder(tmp_path, charged_trips + other_trips)
    )
    assert rows(audit_df, "pulocationid", "charged_percent", "agrees") == [
        (1, 100, True),
        (2, 100, False),
        (4, 0, True),
    ]


def test_late_arrival_profile_reports_cumulative_completeness(spark, tmp_path):
    files = [file_of("2024-12"), file_of("2024-12"), file_of("2025-02"), "stray"]
    data_dir = town.build_input_folder(
        tmp_path, [trip("2024-12-01 08:00", source_file=name) for name in files]
    )
    assert rows(late_arrival_profile(spark, data_dir).drop("year_month")) == [
        (None, 1, 100),
        (0, 2, 50),
        (2, 1, 75),
    ]


def test_reissue_changes_diffs_consecutive_editions_including_duplicates(
    spark, tmp_path
):
    reissued = [
        trip(edition=2),
        trip(edition=2, tip_amount=1.0),
        *[trip(edition=5, tip_amount=1.0)] * 3,
    ]
    data_dir = town.build_input_folder(
        tmp_path, [trip(), trip(), trip("2025-04-01 08:00")], trips_reissued=reissued
    )
    assert rows(reissue_changes(spark, data_dir).drop("source_file")) == [
        (2, 1, 1, 1, 1),
        (5, 2, 1, 2, 1),
    ]
