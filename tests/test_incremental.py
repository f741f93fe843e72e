import os
from datetime import date
from pathlib import Path

import pytest

from flagfall import storage
from flagfall.cli import main
from flagfall.dataset import Dataset
from flagfall.plans.etl import incremental
from flagfall.plans.etl.incremental import (
    IncrementalTrips,
    append_new_months,
    replace_reissued_files,
    sync_monthly_folder,
)
from flagfall.schemas import MONTH_COLUMNS
from flagfall.settings import Settings
from tests import town
from tests.compare import rows
from tests.town import file_of, trip

FEBRUARY, MARCH, APRIL = (file_of(f"2025-0{month}") for month in (2, 3, 4))


def test_append_loads_late_arriving_rows_and_is_idempotent(spark, tmp_path, out_dir):
    data_dir = town.build_input_folder(tmp_path, [trip("2025-02-01 08:00")] * 2)
    append_new_months(spark, data_dir, out_dir=out_dir)
    town.append_trips(
        data_dir,
        [trip("2025-03-01 08:00"), trip("2025-02-20 08:00", source_file=MARCH)],
    )
    expected = [
        (2025, 2, 1, 2, 1, 25.0),
        (2025, 2, 2, 1, 1, 12.5),
        (2025, 3, 2, 1, 1, 12.5),
    ]
    assert rows(append_new_months(spark, data_dir, out_dir=out_dir)) == expected
    assert rows(append_new_months(spark, data_dir, out_dir=out_dir)) == expected
    table = IncrementalTrips(Dataset(spark, data_dir), out_dir)
    assert rows(table.ledger(), "source_file", "edition", "run_no") == [
        (FEBRUARY, 1, 1),
        (MARCH, 1, 2),
    ]
    assert (
        main(
            [
                "validate_processed_trips",
                "--data",
                data_dir,
                "--trips",
                table.path,
                "--lineage",
            ]
        )
        == 0
    )


def test_extending_date_range_backfills_previously_excluded_trips(
    spark, tmp_path, out_dir
):
    future_dated_trip = trip("2025-04-01 00:01", source_file=MARCH)
    data_dir = town.build_input_folder(
        tmp_path,
        [trip("2025-02-01 08:00"), trip(), future_dated_trip, trip("2025-04-02 08:00")],
    )
    append_new_months(
        spark, data_dir, settings=Settings(end=date(2025, 4, 1)), out_dir=out_dir
    )
    for _ in range(2):
        appended_counts = rows(
            append_new_months(spark, data_dir, out_dir=out_dir),
            "pickup_month",
            "run_no",
            "trips",
        )
        assert appended_counts == [(2, 1, 1), (3, 1, 1), (4, 2, 2)]


def test_crash_before_ledger_write_does_not_lose_or_duplicate_rows(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = town.build_input_folder(
        tmp_path, [trip(), trip("2025-02-20 08:00", source_file="späte Fahrten/1:2")]
    )
    with monkeypatch.context() as patch, pytest.raises(town.SimulatedCrash):
        patch.setattr(storage, "replace_table", town.stop)
        append_new_months(spark, data_dir, out_dir=out_dir)
    assert rows(
        append_new_months(spark, data_dir, out_dir=out_dir), *MONTH_COLUMNS, "trips"
    ) == [(2025, 2, 1), (2025, 3, 1)]


@pytest.fixture
def reissued(tmp_path):
    """Build an input directory with reissued source files.

    March is reissued twice and loses its late-arriving January row. April's new edition has no valid rows. May is new.
    """
    original_trips = [
        trip("2025-02-01 08:00"),
        trip("2025-03-01 08:00"),
        trip("2025-01-20 08:00", source_file=MARCH),
        trip("2025-04-01 08:00"),
    ]
    corrections = [
        trip("2025-03-02 08:00", edition=2),
        *[trip("2025-03-03 08:00", edition=3)] * 2,
        trip("2025-02-03 08:00", edition=3, source_file=MARCH),
        trip("2025-04-01 08:00", edition=2, fare_amount=-1.0),
        trip("2025-05-01 08:00", edition=2),
    ]
    return town.build_input_folder(tmp_path, original_trips, trips_reissued=corrections)


EXPECTED_MERGED_ROWS = [
    (FEBRUARY, 2025, 2, 1, 1, 12.5),
    (MARCH, 2025, 2, 3, 1, 12.5),
    (MARCH, 2025, 3, 3, 2, 25.0),
    (file_of("2025-05"), 2025, 5, 2, 1, 12.5),
]


def test_latest_edition_replaces_file_without_rewriting_other_files(
    spark, reissued, out_dir
):
    def list_data_files(pattern: str) -> set[Path]:
        return set(Path(out_dir).glob(f"trips_by_file/*/{pattern}/*/*.parquet"))

    append_new_months(spark, reissued, out_dir=out_dir)
    february_files = list_data_files("pickup_month=2")
    assert (
        rows(replace_reissued_files(spark, reissued, out_dir=out_dir))
        == EXPECTED_MERGED_ROWS
    )
    assert february_files and february_files < list_data_files("pickup_month=2")

    files_before_rerun = list_data_files("*")
    assert (
        rows(replace_reissued_files(spark, reissued, out_dir=out_dir))
        == EXPECTED_MERGED_ROWS
    )
    assert list_data_files("*") == files_before_rerun


def test_rerun_recovers_from_crash_during_merge(spark, reissued, out_dir, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(town.SimulatedCrash):
        patch.setattr(IncrementalTrips, "_empty_outdated", town.stop)
        replace_reissued_files(spark, reissued, out_dir=out_dir)
    assert (
        rows(replace_reissued_files(spark, reissued, out_dir=out_dir))
        == EXPECTED_MERGED_ROWS
    )


def corrupt_preserving_metadata(files: list[Path]) -> None:
    """Overwrite the files with zeros so that any read fails, preserving their sizes and timestamps."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_incremental_run_skips_already_processed_part_files(spark, reissued, out_dir):
    replace_reissued_files(spark, reissued, out_dir=out_dir)
    corrupt_preserving_metadata(
        [*Path(reissued).glob("trips_v*/*"), Path(reissued, "trips_reissued.parquet")]
    )
    town.append_trips(reissued, [trip("2025-06-01 08:00")])
    june_row = (file_of("2025-06"), 2025, 6, 1, 1, 12.5)
    assert rows(replace_reissued_files(spark, reissued, out_dir=out_dir)) == [
        *EXPECTED_MERGED_ROWS,
        june_row,
    ]


@pytest.fixture
def downloads(tmp_path) -> Path:
    """Write raw monthly files. The March file has a late-arriving January row and a future-dated April row."""
    raw_dir = tmp_path / "raw files"
    town.write_monthly_file(raw_dir, "2022-12", [trip("2023-01-01 08:00")], "trips_v1")
    town.write_monthly_file(raw_dir, "2025-02", [trip("2025-02-01 08:00")], "trips_v1")
    town.write_monthly_file(
        raw_dir, "2025-03", [trip(), trip("2025-01-20 08:00"), trip("2025-04-01 00:01")]
    )
    town.write_monthly_file(raw_dir, "2025-03 (1)", [trip()])
    return raw_dir


@pytest.fixture
def sync(spark, tmp_path, downloads, out_dir):
    """Return a callable that runs the sync job once and returns trip counts by month."""
    options = {"out_dir": out_dir, "zones_dir": town.build_input_folder(tmp_path)}
    return lambda: dict(
        rows(
            sync_monthly_folder(spark, str(downloads), **options),
            "pickup_month",
            "trips",
        )
    )


def test_sync_handles_added_overwritten_and_deleted_files(sync, downloads, out_dir):
    assert sync() == {1: 1, 2: 1, 3: 1}
    initial_files = set(Path(out_dir).rglob("*"))
    town.write_monthly_file(downloads, "2025-04", [trip("2025-04-02 08:00")])
    assert sync() == {1: 1, 2: 1, 3: 1, 4: 2}
    assert initial_files < set(Path(out_dir).rglob("*"))

    town.write_monthly_file(
        downloads, "2025-03", [trip(), trip(), trip("2025-04-01 00:01")]
    )
    assert sync() == {2: 1, 3: 2, 4: 2}
    (downloads / APRIL).unlink()
    assert sync() == {2: 1, 3: 2}

    files_before_rerun = set(Path(out_dir).rglob("*"))
    corrupt_preserving_metadata(list(downloads.iterdir()))
    assert (
        sync() == {2: 1, 3: 2} and set(Path(out_dir).rglob("*")) == files_before_rerun
    )


def test_sync_removes_uncommitted_rows_when_source_changes_after_crash(
    sync, downloads, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(town.SimulatedCrash):
        patch.setattr(IncrementalTrips, "_record", town.stop)
        sync()
    town.write_monthly_file(downloads, "2025-03", [trip()] * 3)
    assert sync() == {2: 1, 3: 3}


def test_extending_date_range_rereads_only_files_with_trips_in_new_months(
    sync, downloads
):
    town.write_monthly_file(
        downloads,
        "2025-02",
        [trip("2025-02-01 08:00"), trip("2029-01-01 08:00"), trip("2098-01-01 08:00")],
    )
    town.write_monthly_file(
        downloads,
        "2025-03",
        [trip(), trip("2025-04-01 00:00"), trip("2025-06-30 23:59")],
    )
    sync()
    corrupt_preserving_metadata([downloads / FEBRUARY])
    town.write_monthly_file(downloads, "2025-04", [trip("2025-04-02 08:00")])
    assert sync() == {2: 1, 3: 1, 4: 2}
    corrupt_preserving_metadata([downloads / APRIL])
    town.write_monthly_file(downloads, "2025-06", [])
    assert sync() == {2: 1, 3: 1, 4: 2, 6: 1}


def test_initial_load_skips_stale_row_scan(
    spark, tmp_path, downloads, out_dir, monkeypatch
):
    original_replace_partitions = storage.replace_partitions

    def write_and_corrupt(trips, path, partition_by):
        original_replace_partitions(trips, path, partition_by)
        corrupt_preserving_metadata(list(Path(path).rglob("*.parquet")))

    monkeypatch.setattr(storage, "replace_partitions", write_and_corrupt)
    sync_monthly_folder(
        spark,
        str(downloads),
        out_dir=out_dir,
        zones_dir=town.build_input_folder(tmp_path),
    )
    assert rows(spark.read.parquet(f"{out_dir}/file_ledger"), "source_file") == [
        (FEBRUARY,),
        (MARCH,),
    ]


def test_extending_date_range_restores_trips_dropped_by_shorter_range(sync, downloads):
    town.write_monthly_file(downloads, "2025-04", [])
    assert sync() == {1: 1, 2: 1, 3: 1, 4: 1}
    (downloads / APRIL).unlink()
    assert sync() == {1: 1, 2: 1, 3: 1}
    town.write_monthly_file(downloads, "2025-04", [])
    assert sync() == {1: 1, 2: 1, 3: 1, 4: 1}


def test_backfills_future_dated_duplicates_from_file_that_initially_loaded_no_rows(
    sync, downloads
):
    incomplete_trips = [
        trip(pulocationid=None),
        trip(tpep_pickup_datetime=None),
        trip("2025-04-01 08:00", fare_amount=None),
    ]
    town.write_monthly_file(downloads, "2025-02", [])
    town.write_monthly_file(
        downloads,
        "2025-03",
        [*incomplete_trips, *[trip("2025-04-01 08:00", total_amount=None)] * 2],
    )
    assert sync() == {}
    town.write_monthly_file(downloads, "2025-04", [])
    assert sync() == {4: 2}


def test_rereads_file_when_ledger_lacks_future_dated_trip_metrics(
    sync, downloads, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "observed", lambda observation: {})
        sync()
    town.write_monthly_file(downloads, "2025-04", [])
    assert sync() == {1: 1, 2: 1, 3: 1, 4: 1}
