import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flagfall.plans.etl.processed import enrich_trips
from flagfall.schemas import MONTH_COLUMNS, PROCESSED_TYPES
from flagfall.streaming import totals
from flagfall.streaming.monthly_folder import stream_monthly_folder
from flagfall.streaming.runner import Pace
from flagfall.streaming.totals import stream_violation_monitor, stream_zone_hour_demand
from flagfall.streaming.trips import stream_processed_trips
from tests import town
from tests.compare import rows
from tests.town import file_of, trip

ONE_FILE_PER_BATCH = Pace(max_files_per_batch=1)


def test_trips_are_appended_exactly_once_on_batch_replay(spark, tmp_path, out_dir):
    data_dir = town.build_input_folder(
        tmp_path, [trip()] * 2, trips_v1=[trip("2023-01-02 08:00")]
    )
    stream_processed_trips(spark, data_dir, out_dir=out_dir)
    # Delete the commit log so the batch looks unfinished, simulating a crash right after the write.
    for commit_file in Path(out_dir).glob("checkpoints/streamed_trips/commits/*"):
        commit_file.unlink()
    town.append_trips(
        data_dir, [trip("2023-01-03 08:00", source_file=file_of("2024-05"))], "trips_v2"
    )
    trips_df = stream_processed_trips(
        spark, data_dir, out_dir=out_dir, pace=ONE_FILE_PER_BATCH
    )
    assert (
        rows(trips_df, *MONTH_COLUMNS, "pickup_is_crz_zone")
        == [(2023, 1, True)] * 2 + [(2025, 3, True)] * 2
    )


def test_late_rows_update_hourly_totals_after_crash_recovery(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = town.build_input_folder(
        tmp_path,
        [trip("2025-03-09 02:10"), trip("2026-05-31 23:30"), trip("2029-01-01 00:00")],
    )
    original_upsert = totals.upsert
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            totals,
            "upsert",
            lambda *args, **kwargs: town.stop(original_upsert(*args, **kwargs)),
        )
        stream_zone_hour_demand(spark, data_dir, out_dir=out_dir)
    town.append_trips(data_dir, [trip("2025-03-09 02:50", fare_amount=5.0)])
    town.append_trips(data_dir, [trip("2025-03-09 03:00"), trip(fare_amount=-1.0)])
    assert rows(
        stream_zone_hour_demand(
            spark, data_dir, out_dir=out_dir, pace=ONE_FILE_PER_BATCH
        )
    ) == [
        (1, datetime(2025, 3, 9, 2), 2, 15.0),
        (1, datetime(2025, 3, 9, 3), 1, 10.0),
        (1, datetime(2026, 5, 31, 23), 1, 10.0),
    ]


def test_violation_counts_accumulate_across_restarts(spark, tmp_path, out_dir):
    march_file = file_of("2025-03")
    data_dir = town.build_input_folder(
        tmp_path, [trip(), trip(pulocationid=264, fare_amount=-1.0)]
    )
    assert rows(stream_violation_monitor(spark, data_dir, out_dir=out_dir)) == [
        (march_file, 2, 1, 1, 0, 0, 0, 1)
    ]
    town.append_trips(
        data_dir,
        [trip(fare_amount=None), trip("2031-01-01 00:00", source_file="stray")],
    )
    assert rows(stream_violation_monitor(spark, data_dir, out_dir=out_dir)) == [
        ("stray", 1, 0, 0, 0, 0, 1, 0),
        (march_file, 3, 1, 1, 0, 0, 0, 1),
    ]


def test_output_table_is_readable_between_micro_batches(spark, tmp_path, out_dir):
    data_dir = town.build_input_folder(tmp_path, [trip()])
    session = spark.newSession()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_violation_monitor,
            session,
            data_dir,
            out_dir=out_dir,
            pace=Pace(interval="1 second"),
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            for expected_count in (2, 3):
                town.append_trips(data_dir, [trip()])
                # Wait twice: the first call can return after a file listing that started before the append.
                query.processAllAvailable()
                query.processAllAvailable()
                assert rows(
                    spark.read.parquet(f"{out_dir}/live_violations"), "row_count"
                ) == [(expected_count,)]
        finally:
            query.stop()
        assert rows(future.result(), "row_count") == [(3,)]


def test_monthly_files_of_any_schema_are_counted_exactly_once_on_batch_replay(
    spark, tmp_path, out_dir
):
    january_trips = [
        trip("2023-01-02 08:00", airport_fee=1.25),
        trip("2023-01-02 08:30", fare_amount=-1.0),
    ]
    march_trips = [trip(pulocationid=3), trip("2023-01-02 08:45")]
    raw_dir = tmp_path / "raw files"
    data_dir = town.build_input_folder(tmp_path, january_trips + march_trips)
    town.write_monthly_file(raw_dir, "2023-01", january_trips, "trips_v1")
    for skipped_month in ("2022-12", "2023-01 (1)"):
        town.write_monthly_file(raw_dir, skipped_month, january_trips)
    stream_monthly_folder(spark, str(raw_dir), out_dir=out_dir, zones_dir=data_dir)
    for commit_file in Path(out_dir).glob("checkpoints/followed/commits/*"):
        commit_file.unlink()
    town.write_monthly_file(raw_dir, "2025-03", march_trips)

    summary_df = stream_monthly_folder(
        spark, str(raw_dir), out_dir=out_dir, zones_dir=data_dir
    )
    assert [row for row in rows(summary_df) if any(row[1:])] == [
        ("2023-01", 2, 1, 2, 2, 1.25, 1, 20.0),
        ("2025-03", 2, 2, 1, 0, 0.0, 1, 10.0),
    ]
    assert rows(
        spark.read.parquet(f"{out_dir}/followed/trips"), *PROCESSED_TYPES
    ) == rows(enrich_trips(spark, data_dir))


def test_summary_formats_month_labels_after_aggregation_and_counts_edge_case_rows(
    spark, tmp_path, out_dir, capsys
):
    raw_dir = tmp_path / "raw"
    incomplete = [trip(pulocationid=None), trip(tpep_pickup_datetime=None)]
    town.write_monthly_file(raw_dir, "2025-02", [])
    town.write_monthly_file(raw_dir, "2025-03", [trip(), trip(), *incomplete])
    town.write_monthly_file(raw_dir, "2026-06", [trip("2026-05-31 23:59")])
    summary_df = stream_monthly_folder(
        spark,
        str(raw_dir),
        out_dir=out_dir,
        zones_dir=town.build_input_folder(tmp_path),
    )
    summary_df.explain()
    assert capsys.readouterr().out.count("format_string") == 1
    assert [row for row in rows(summary_df) if any(row[1:])] == [
        ("2025-03", 4, 2, 2, 2, 0.0, 1, 20.0),
        ("2026-05", 0, 0, 1, 1, 0.0, 1, 10.0),
    ]
