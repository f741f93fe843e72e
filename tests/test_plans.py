"""Test the query plan properties that determine job performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from flagfall.catalog import discover_jobs
from flagfall.dataset import Dataset
from flagfall.operators.joins import BROADCAST_ROW_LIMIT
from flagfall.plans.etl.processed import build_processed_trips
from flagfall.session import clone_session
from flagfall.settings import Settings
from tests import town

# One pass over the raw trips takes two scans: one for the first schema version and one for all later versions.
SCANS_PER_PASS = 2


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return town.build_input_folder(tmp_path_factory.mktemp("plans"), [town.trip()])


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, so only explicit broadcast hints apply."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "approx_service_coverage",
        "average_distance",
        "boundary_index",
        "crz_baseline_index",
        "crz_route_mix",
        "fill_value_profile",
        "forecast_baseline_backtest",
        "gate_dry_run",
        "join_coverage",
        "occupied_cabs_by_hour",
        "partition_audit",
        "raw_validity_suite",
        "recommend_next_zones",
        "reconcile_monthly_counts",
        "toll_difference_in_differences",
        "toll_effect_bootstrap",
        "toll_event_study",
        "toll_interrupted_series",
        "violation_report",
        "weather_correlation",
        "zone_hour_context_features",
        "zone_hour_lag_features",
        "zone_hour_spatial_features",
    ],
)
def test_trips_are_scanned_once_without_cartesian_or_nested_loop_joins(
    large, data_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](large, data_dir))
    assert (
        len(re.findall(r"^Location: .*trips_v", plan, re.MULTILINE)) == SCANS_PER_PASS
    )
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        parse_operators(plan)
    )


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(
    large, data_dir, plan_of
):
    plan = plan_of(discover_jobs()["trips_by_hour"](large, data_dir))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(pulocationid,263\).*LessThan\(tpep_pickup_datetime",
        plan,
    )
    assert not re.search(r"ReadSchema: .*(total_amount|source_file)", plan)


def test_zone_joins_do_not_shuffle_trips(large, data_dir, plan_of):
    operators = parse_operators(
        plan_of(Dataset(large, data_dir).materialize_zone_flags().processed_trips)
    )
    assert operators.count("BroadcastHashJoin") == 2
    assert not [name for name in operators if name == "Exchange" or "Python" in name]


def test_occupancy_shuffles_only_two_columns_before_aggregating_totals(
    large, data_dir, plan_of
):
    plan = plan_of(discover_jobs()["occupied_cabs_by_hour"](large, data_dir))
    column_counts = re.findall(
        r"^\(\d+\) Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning",
        plan,
        re.MULTILINE,
    )
    # One shuffle each for the hourly grid, the event aggregation, the event sort and the per-minute totals.
    assert sorted(map(int, column_counts)) == [1, 2, 2, 6]
    assert "BroadcastExchange" not in parse_operators(plan)


def test_zone_table_above_row_limit_is_not_broadcast(large, data_dir, plan_of):
    dataset = Dataset(large, data_dir, Settings(last_zone=BROADCAST_ROW_LIMIT + 1))
    assert "BroadcastHashJoin" not in parse_operators(plan_of(dataset.processed_trips))


def test_narrow_date_range_prunes_stored_table_partitions(
    large, data_dir, plan_of, out_dir
):
    build_processed_trips(large, data_dir, out_dir=out_dir)
    settings = Settings(
        start=date(2025, 3, 1), end=date(2025, 4, 1), trips_path=f"{out_dir}/trips"
    )
    assert re.search(
        r"PartitionFilters: .*pickup_month",
        plan_of(Dataset(large, data_dir, settings).trips),
    )


def test_zone_csv_files_are_parsed_without_python_udfs(large, data_dir, plan_of):
    assert not re.search(
        "Python|Arrow|Pandas",
        plan_of(discover_jobs()["read_zone_lookup_csv"](large, data_dir)),
    )


def test_cloned_session_inherits_config_without_modifying_parent(large):
    threshold_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    cloned_session = clone_session(large, {threshold_key: "527"})
    assert (cloned_session.conf.get(threshold_key), large.conf.get(threshold_key)) == (
        "527",
        "128",
    )
    assert cloned_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
