"""Test building, validating and publishing the processed table."""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from flagfall.cli import main
from flagfall.plans.etl import publishing
from flagfall.plans.etl.processed import build_processed_trips
from flagfall.plans.etl.raw import load_raw_trips, study_window_files
from flagfall.plans.exploration.demand import monthly_trend
from flagfall.plans.exploration.places import borough_revenue
from flagfall.plans.exploration.report import analyze_stored_tables
from flagfall.plans.exploration.toll import crz_monthly
from flagfall.plans.quality.gate import validate_processed_trips
from flagfall.plans.quality.spot_check import (
    KNOWN_INSIDE,
    KNOWN_OUTSIDE,
    known_zone_check,
    spot_check_processed,
)
from flagfall.plans.weather.table import ingest_weather
from flagfall.schemas import LINEAGE_TYPES, MONTH_COLUMNS
from flagfall.settings import Settings
from tests import town
from tests.compare import rows
from tests.town import file_of, trip


def failed_checks(report_df) -> list[tuple]:
    return rows(report_df.filter("NOT success"), "check_name", "column_name")


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build the processed table and return the input folder and table path.

    The input includes a late-arriving row, a future-dated row and a file from before the study window.
    """
    base_dir = tmp_path_factory.mktemp("built")
    trips = [
        trip("2025-03-10 08:00"),
        trip("2024-12-31 23:00", source_file=file_of("2025-03")),
        trip("2025-04-01 00:00", source_file=file_of("2025-03")),
        trip("2023-01-01 00:05", source_file=file_of("2022-12")),
    ]
    data_dir = town.build_input_folder(base_dir, trips)
    build_processed_trips(spark, data_dir, out_dir=str(base_dir))
    return data_dir, base_dir / "trips"


def test_source_files_determine_window_and_pickup_time_determines_partition(built):
    _, table_path = built
    partitions = sorted(
        str(path.relative_to(table_path)) for path in table_path.glob("*/*")
    )
    assert partitions == [
        "pickup_year=2024/pickup_month=12",
        "pickup_year=2025/pickup_month=3",
    ]


def test_rebuild_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path, out_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    build_processed_trips(
        session,
        town.build_input_folder(tmp_path / "first", [trip("2024-01-01 08:00")]),
        out_dir=out_dir,
    )
    rebuilt_df = build_processed_trips(
        session, town.build_input_folder(tmp_path / "second", [trip()]), out_dir=out_dir
    )
    assert rows(rebuilt_df, *MONTH_COLUMNS) == [(2025, 3)]


@pytest.mark.parametrize(
    "observed",
    [None, {}, {"kept": 2, "total": 4}],
    ids=["exact", "lost", "counted twice"],
)
def test_cleaning_report_is_exact_regardless_of_observed_metrics(
    spark, tmp_path, caplog, monkeypatch, observed
):
    if observed is not None:
        monkeypatch.setattr(
            "flagfall.plans.etl.processed._observed", lambda observation: observed
        )
    with caplog.at_level(logging.INFO, "flagfall"):
        build_processed_trips(
            spark, town.build_input_folder(tmp_path, [trip(), trip(pulocationid=264)])
        )
    assert "2 trips before cleaning, 1 after" in caplog.text
    assert "holds 1 trips from 1 files" in caplog.text


def test_analyses_read_stored_table_and_skip_months_outside_window(
    spark, tmp_path, built
):
    settings = Settings(start=date(2025, 1, 1), trips_path=str(built[1]))
    assert rows(
        monthly_trend(spark, town.build_input_folder(tmp_path), settings=settings)
    ) == [(2025, 3, "2025-03", 1)]


def test_pickup_analyses_require_only_stored_table(spark, tmp_path, built):
    missing_dir = str(tmp_path / "nowhere")
    settings = Settings(trips_path=str(built[1]))
    assert rows(borough_revenue(spark, missing_dir, settings=settings)) == [
        ("Manhattan", 25.0, 2)
    ]
    assert (
        rows(
            crz_monthly(spark, missing_dir, settings=settings),
            "pickup_is_crz_zone",
            "trips",
        )
        == [(True, 1)] * 2
    )


def test_stored_tables_are_analyzed_as_is_without_raw_input(spark, tmp_path, out_dir):
    hours = ["2027-02-01T08:00", "2027-02-01T08:00", "2027-02-01T09:00"]
    weather = [
        town.weather_response(
            1, hours, temperature_2m=[1, 5, None], precipitation=[0, 0, 3]
        )
    ]
    trips = [trip("2027-02-01 08:00")] * 2 + [
        trip(pulocationid=9, dolocationid=9, total_amount=None)
    ]
    data_dir = town.build_input_folder(tmp_path, trips, weather_responses=weather)
    warehouse = str(tmp_path / "warehouse")
    build_processed_trips(spark, data_dir, out_dir=warehouse)
    ingest_weather(spark, data_dir, out_dir=warehouse)
    stored_files = set(Path(warehouse).rglob("*"))
    assert rows(analyze_stored_tables(spark, warehouse, out_dir=out_dir)) == [
        (date(2025, 3, 10), None, None, None, 1, None, None, None, None, None),
        (date(2027, 2, 1), "Manhattan", True, False, 2, 25.0, 1.0, 5.0, 1.0, None),
    ]
    assert len(list(Path(out_dir, "exploration").iterdir())) == 13
    assert rows(spark.read.parquet(f"{out_dir}/exploration/borough_revenue")) == [
        (None, None, 1),
        ("Manhattan", 25, 2),
    ]
    assert set(Path(warehouse).rglob("*")) == stored_files


def test_trip_file_names_must_match_pattern_exactly(spark, tmp_path):
    invalid_names = [
        *map(file_of, ("2026-13", "2026-1", "２０２６-01")),
        file_of("2026-01") + "\n",
        file_of("2026-01").title(),
    ]
    listing = [
        (name, None)
        for name in (file_of("2022-12"), file_of("2024-12"), *invalid_names)
    ]
    files_df = study_window_files(
        spark, town.build_input_folder(tmp_path, trip_files=listing)
    )
    assert files_df.filter("file_month IS NULL AND NOT in_window").count() == len(
        invalid_names
    )
    assert rows(files_df.filter("in_window"), "file_name", "window_end") == [
        (file_of("2024-12"), date(2025, 1, 1))
    ]


@pytest.mark.parametrize(
    "job", [study_window_files, load_raw_trips, build_processed_trips]
)
def test_raises_when_study_window_has_no_files(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, town.build_input_folder(tmp_path, [trip("2022-12-01 08:00")]))


def test_quality_gate_passes_valid_table(spark, built):
    data_dir, table_path = built
    report_df = validate_processed_trips(
        spark, data_dir, settings=Settings(trips_path=str(table_path))
    )
    assert rows(report_df, "success") == [(True,)] * 20
    assert (
        main(
            ["validate_processed_trips", "--data", data_dir, "--trips", str(table_path)]
        )
        == 0
    )


@pytest.mark.parametrize(
    "damage, failures",
    [
        (lambda df: df.withColumn("extra_column", lit(1)), [("columns_match", "*")]),
        (
            lambda df: df.withColumn("pickup_hour", lit(24)),
            [("between", "pickup_hour")],
        ),
        (
            lambda df: df.withColumn("pickup_year", lit(2026)),
            [("between", "pickup_year")],
        ),
        (
            lambda df: df.drop("fare_amount"),
            [("between", "fare_amount"), ("columns_match", "*")],
        ),
        (
            lambda df: df.withColumns(dict.fromkeys(LINEAGE_TYPES, lit("x"))),
            [("columns_match", "*")],
        ),
        (lambda df: df.limit(0), [("row_count", "*")]),
    ],
)
def test_quality_gate_fails_only_expected_checks_for_corrupted_table(
    spark, built, out_dir, damage, failures
):
    data_dir, table_path = built
    damage(spark.read.parquet(str(table_path))).write.partitionBy(
        *MONTH_COLUMNS
    ).parquet(out_dir)
    assert (
        failed_checks(
            validate_processed_trips(
                spark, data_dir, settings=Settings(trips_path=out_dir)
            )
        )
        == failures
    )
    assert (
        main(["validate_processed_trips", "--data", data_dir, "--trips", out_dir]) == 1
    )


def test_quality_gate_fails_when_one_partition_is_missing_a_column(
    spark, built, out_dir
):
    data_dir, table_path = built
    df = spark.read.parquet(str(table_path))
    df.filter("pickup_year = 2024").write.partitionBy(*MONTH_COLUMNS).parquet(out_dir)
    df.filter("pickup_year = 2025").drop("fare_amount").write.partitionBy(
        *MONTH_COLUMNS
    ).parquet(out_dir, "append")
    report_df = validate_processed_trips(
        spark, data_dir, settings=Settings(trips_path=out_dir)
    )
    assert failed_checks(report_df) == [
        ("between", "fare_amount"),
        ("columns_match", "*"),
    ]
    assert (
        main(["validate_processed_trips", "--data", data_dir, "--trips", out_dir]) == 1
    )


def test_spot_check_counts_all_raw_rows_and_fails_on_missing_months(spark, built):
    data_dir, table_path = built
    report_df = spot_check_processed(
        spark, data_dir, settings=Settings(trips_path=str(table_path))
    )
    assert rows(report_df) == [(4, 2, 2, 50.0, 2, 27, True, 1, False)]
    assert (
        main(["spot_check_processed", "--data", data_dir, "--trips", str(table_path)])
        == 1
    )


def test_known_zone_check_fails_on_inconsistent_trip_flags(spark, tmp_path):
    lookup = [
        (1, "Manhattan", "SoHo"),
        (2, "Manhattan", "SoHo"),
        (3, "Queens", "Astoria"),
        (9, "Queens", "Astoria"),
    ]
    trips = [trip(pulocationid=zone) for zone in (1, 2, 3, 4, 9)]
    data_dir = town.build_input_folder(
        tmp_path, trips, zone_lookup=[*lookup, (4, "Queens", "JFK Airport")]
    )
    resolved_df = known_zone_check(spark, data_dir).filter("actual IS NOT NULL OR ok")
    assert rows(resolved_df) == [("JFK Airport", False, False, True)]


def test_complete_table_passes_quality_gate_and_spot_check(spark, tmp_path, out_dir):
    names = dict(enumerate(KNOWN_INSIDE + KNOWN_OUTSIDE, 1))
    data_dir = town.build_input_folder(
        tmp_path,
        [trip("2023-01-09 08:00", pulocationid=zone) for zone in names],
        zone_lookup=[(zone, "Manhattan", name) for zone, name in names.items()],
        zone_shapes=[
            (zone, zone, [[town.ZONE_RINGS[1 if names[zone] in KNOWN_INSIDE else 4]]])
            for zone in names
        ],
    )
    assert main(["publish_gated_trips", "--data", data_dir, "--out", out_dir]) == 0
    assert publishing.read_published(spark, out_dir).count() == len(names)


def test_published_table_changes_only_after_quality_gate_passes(
    spark, tmp_path, out_dir, monkeypatch
):
    def read_published_fares() -> list[tuple]:
        return rows(publishing.read_published(spark, out_dir), "fare_amount")

    first_dir = town.build_input_folder(tmp_path / "first", [trip(fare_amount=1.0)])
    assert main(["publish_gated_trips", "--data", first_dir, "--out", out_dir]) == 1
    assert read_published_fares() == [(1.0,)]
    release_dir = Path(publishing.published_path(spark, out_dir)).parent
    assert spark.read.parquet(str(release_dir / "gate_report")).count() == 20
    assert not spark.read.parquet(str(release_dir / "spot_check_report")).first().passed

    unknown_zone_dir = town.build_input_folder(
        tmp_path / "bad", [trip("2025-04-01 08:00", pulocationid=99)]
    )
    assert rows(
        publishing.publish_gated_trips(spark, unknown_zone_dir, out_dir=out_dir)
    ) == [(2025, 4, 1, 12.5, False, 0)]
    assert read_published_fares() == [(1.0,)]

    second_dir = town.build_input_folder(tmp_path / "second", [trip(fare_amount=2.0)])
    with monkeypatch.context() as patch, pytest.raises(town.SimulatedCrash):
        patch.setattr(publishing.storage, "mark", town.stop)
        publishing.publish_gated_trips(spark, second_dir, out_dir=out_dir)
    assert read_published_fares() == [(1.0,)]
    publishing.publish_gated_trips(spark, second_dir, out_dir=out_dir)
    assert read_published_fares() == [(2.0,)]
