import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from flagfall import storage
from flagfall.plans.weather.demand import weather_correlation
from flagfall.plans.weather.table import (
    ingest_weather,
    merge_responses,
    weather_year_chunks,
)
from flagfall.sources.inputs import TableFolder
from tests import town
from tests.compare import rows
from tests.town import file_of, weather_response, trip

HOURS = ["2025-03-09T01:00", "2025-03-09T02:00", "2025-03-09T03:00"]


def test_ingests_only_valid_responses(spark, tmp_path, out_dir, caplog):
    valid_response = weather_response(
        1,
        [HOURS[1], "2025-03-09", "2025-02-30T00:00"],
        temperature_2m=[1.5, "n/a", 3, 4],
        snowfall=[0],
    )
    valid_json = valid_response["response_json"]
    # Synthetic failures: missing body, error object, truncated JSON, trailing characters, or invalid quoting.
    invalid_bodies = [
        None,
        '{"error": true}',
        '{"hourly": {"time": 1}}',
        valid_json[:-1],
        valid_json + "}",
        valid_json.replace('"', "'"),
        "",
    ]
    invalid_responses = [
        valid_response | {"response_id": 10 + index, "response_json": body}
        for index, body in enumerate(invalid_bodies)
    ]
    with caplog.at_level(logging.INFO, "flagfall"):
        weather_df = ingest_weather(
            spark,
            town.build_input_folder(
                tmp_path, weather_responses=[valid_response, *invalid_responses]
            ),
            out_dir=out_dir,
        )
    assert rows(weather_df) == [
        (None, None, None, None),
        (None, 3.0, None, None),
        (datetime(2025, 3, 9, 2), 1.5, None, 0),
    ]
    assert f"{len(invalid_bodies)} weather responses are not usable" in caplog.text
    unusable_ids = rows(
        spark.read.parquet(f"{out_dir}/unusable_weather_responses"), "response_id"
    )
    assert unusable_ids == [
        (response["response_id"],) for response in invalid_responses
    ]


def test_non_array_measure_is_null_without_affecting_other_columns(
    spark, tmp_path, out_dir
):
    malformed_response = weather_response(
        1, HOURS[:1], temperature_2m=5, precipitation={"unit": ["mm"]}, snowfall=[0.5]
    )
    weather_df = ingest_weather(
        spark,
        town.build_input_folder(tmp_path, weather_responses=[malformed_response]),
        out_dir=out_dir,
    )
    assert rows(weather_df) == [(datetime(2025, 3, 9, 1), None, None, 0.5)]


@pytest.fixture
def responses(spark, tmp_path):
    overlapping_responses = [
        weather_response(1, HOURS, "2026-06-01", temperature_2m=[1, 1, 1]),
        weather_response(2, [HOURS[2], HOURS[2]], "2026-06-01", temperature_2m=[2, 3]),
        weather_response(0, [HOURS[1]], "2026-07-01", temperature_2m=[None]),
    ]
    return TableFolder(
        spark,
        town.build_input_folder(tmp_path, weather_responses=overlapping_responses),
    ).weather_responses()


EXPECTED_LATEST_READINGS = [(0, None), (1, 1.0), (2, 3.0)]


@pytest.mark.parametrize("order", [(1, 2, 0), (0, 2, 1, 1)])
def test_merge_keeps_latest_fetch_regardless_of_arrival_order(
    responses, out_dir, order
):
    for response_id in order:
        stored_df = merge_responses(
            responses.filter(f"response_id = {response_id}"), out_dir
        )
    assert rows(stored_df, "response_id", "temperature_2m") == EXPECTED_LATEST_READINGS
    assert not list(Path(out_dir).glob("current_weather/_journal/*"))


def test_merge_recovers_lost_partition_from_journal_after_crash(
    responses, out_dir, monkeypatch
):
    def truncate_partition_and_crash(merged_df, path, partition_by):
        storage.replace_table(
            merged_df.drop(*partition_by).limit(0), f"{path}/year=2025"
        )
        raise town.SimulatedCrash

    merge_responses(responses.filter("response_id = 1"), out_dir)
    with monkeypatch.context() as patch, pytest.raises(town.SimulatedCrash):
        patch.setattr(storage, "replace_partitions", truncate_partition_and_crash)
        merge_responses(responses.filter("response_id = 2"), out_dir)
    for response_id in (2, 0, 2):
        stored_df = merge_responses(
            responses.filter(f"response_id = {response_id}"), out_dir
        )
    assert rows(stored_df, "response_id", "temperature_2m") == EXPECTED_LATEST_READINGS


def test_last_year_chunk_ends_at_latest_trip_file_month(spark, tmp_path):
    failed_response = weather_response(2, []) | {
        "start_date": date(2026, 1, 1),
        "end_date": date(2026, 2, 28),
        "response_json": None,
    }
    trip_files = [(file_of("2026-02"), None)]
    data_dir = town.build_input_folder(
        tmp_path,
        trip_files=trip_files,
        weather_responses=[weather_response(1, []), failed_response],
    )
    assert rows(
        weather_year_chunks(spark, data_dir), "chunk_end", "responses", "answered"
    ) == [
        (date(2023, 12, 31), 0, False),
        (date(2024, 12, 31), 0, False),
        (date(2025, 12, 31), 1, True),
        (date(2026, 2, 28), 1, False),
    ]


def test_correlation_is_null_for_constant_or_missing_measure(spark, tmp_path):
    timestamps = ["2025-07-01T08:00", "2025-07-02T08:00", "2025-07-03T08:00"]
    trips = [
        trip(pickup)
        for trip_count, pickup in enumerate(timestamps, 1)
        for _ in range(trip_count)
    ]
    summer_response = weather_response(
        1,
        timestamps,
        temperature_2m=[30, 25, 20],
        precipitation=[None, 1, None],
        snowfall=[0.1] * 3,
    )
    correlations_df = weather_correlation(
        spark,
        town.build_input_folder(tmp_path, trips, weather_responses=[summer_response]),
    )
    assert rows(correlations_df) == [(True, None, pytest.approx(-1), None)]
