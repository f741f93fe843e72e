"""Test that every job succeeds on empty trip and zone tables, returning its fixed row count or no rows."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from flagfall.catalog import discover_jobs
from tests import town

JOBS = discover_jobs()

JOB_DEPENDENCIES = {
    "advise_next_hour": ["driver_earnings_optimizer"],
    "analyze_stored_tables": ["build_processed_trips", "ingest_weather"],
    "forecast_next_hour": ["train_forecast_models"],
}

FIXED_ROW_COUNTS = {
    "advise_next_hour": 263,
    "average_distance": 1,
    "build_feature_table": 41 * 20,
    "crz_route_mix": 3,
    "driver_earnings_optimizer": 263 * 744,
    "exploration_report": 13,
    "fill_value_profile": 6,
    "forecast_baseline_backtest": 3 * 40,
    "forecast_demand_intervals": 263 * 744,
    "forecast_next_hour": 263,
    "forecast_rolling_backtest": 263 * 24 * (31 + 30 + 28 + 31),
    "forecast_zone_demand": 263 * 744,
    "gate_dry_run": 12,
    "join_coverage": 2,
    "known_zone_check": 13,
    "occupied_cabs_by_hour": 29_928,
    "partition_audit": 41,
    "raw_file_profile": 1,
    "raw_schema_suite": 40,
    "raw_validity_suite": 5,
    "recommend_next_zones": 263 * 48,
    "reconcile_monthly_counts": 41,
    "spot_check_processed": 1,
    "stream_monthly_folder": 41,
    "study_window_files": 1,
    "toll_difference_in_differences": 4,
    "toll_effect_bootstrap": 1,
    "toll_event_study": 41,
    "toll_impact_study": 5,
    "toll_placebo_dates": 7,
    "toll_synthetic_control": 178,
    "toll_trip_pattern_effect": 3,
    "train_forecast_models": 1,
    "validate_processed_trips": 20,
    "validate_raw_months": 2,
    "violation_report": 9,
    "weather_gap_report": 4,
    "weather_profile": 1,
    "weather_year_chunks": 4,
    "zone_hour_panel": 263 * 41,
}


@pytest.fixture(scope="module")
def nothing(tmp_path_factory):
    trip_files = [(town.file_of("2026-05"), None)]
    base_dir = tmp_path_factory.mktemp("nothing")
    return town.build_input_folder(
        base_dir, trip_files=trip_files, zone_lookup=[], zone_shapes=[], crz_boundary=[]
    )


@pytest.fixture(scope="module")
def results(spark, nothing, ahead):
    def run_job(name: str) -> pa.Table:
        job_dir = f"{nothing}/{name}"
        options = {"data_dir": nothing}
        for upstream_job in JOB_DEPENDENCIES.get(name, ()):
            JOBS[upstream_job](spark, nothing, out_dir=job_dir)
        if name.endswith("_next_hour"):
            options |= {"model_dir": f"{job_dir}/models", "hour": datetime(2026, 6, 1)}
        if name.endswith("_monthly_folder"):
            town.write_monthly_file(Path(job_dir), "2026-05", [])
            options |= {"data_dir": job_dir, "zones_dir": nothing}
        if name == "analyze_stored_tables":
            options |= {"data_dir": job_dir}
        return JOBS[name](spark, **options).toArrow()

    return ahead(run_job)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_tables(results, name):
    assert results(name=name).num_rows == FIXED_ROW_COUNTS.get(name, 0)
