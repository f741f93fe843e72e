"""Tests for exploration job edge cases and for jobs whose output has no exact SQL reference."""

import math

import numpy as np
import pytest

from flagfall.plans.exploration.places import (
    airport_pivot,
    outer_borough_pivot,
    top_zones_by_revenue,
)
from flagfall.plans.exploration.report import exploration_report
from flagfall.plans.exploration.routes import (
    approx_service_coverage,
    approx_trip_quantiles,
)
from flagfall.plans.exploration.toll import boundary_index, crz_baseline_index
from tests import town
from tests.compare import assert_tables_equal, run_query, rows
from tests.town import trip


def test_top_zones_groups_by_name_and_breaks_ties_by_name(spark, tmp_path):
    lookup = [
        (1, "Bronx", "Pier"),
        (2, "Bronx", "Pier"),
        (3, "Bronx", "Étang"),
        (4, "Bronx", "Unpaid"),
    ]
    totals = {1: 5.0, 2: 5.0, 3: 10.001, 4: None, 9: 10.0}
    trips = [
        trip(pulocationid=zone, total_amount=total) for zone, total in totals.items()
    ]
    ranked_df = top_zones_by_revenue(
        spark, town.build_input_folder(tmp_path, trips, zone_lookup=lookup)
    ).drop("pickup_borough")
    assert list(map(tuple, ranked_df.collect())) == [
        ("Pier", 10),
        ("Étang", 10),
        (None, 10),
        ("Unpaid", None),
    ]


def test_pivots_return_null_for_cells_without_trips(spark, tmp_path):
    data_dir = town.build_input_folder(
        tmp_path, [trip(pulocationid=3), trip("2025-04-01 08:00")]
    )
    assert rows(airport_pivot(spark, data_dir)) == [("2025-03", 1, None, None)]
    assert rows(outer_borough_pivot(spark, data_dir)) == [("2025-03", None, None)]


def test_index_requires_baseline_month_before_toll_year(spark, tmp_path):
    crz_trips = (
        [trip("2023-05-01 08:00")]
        + [trip("2024-12-31 08:00")] * 3
        + [trip("2025-01-01 08:00")] * 4
    )
    data_dir = town.build_input_folder(tmp_path, [*crz_trips, trip(pulocationid=2)])
    indexes = rows(
        crz_baseline_index(spark, data_dir),
        "pickup_is_crz_zone",
        "trips_index",
        "revenue_index",
    )
    assert indexes == [(True, 50, 50), (True, 150, 150), (True, 200, 200)]
    assert rows(boundary_index(spark, data_dir), "year_month", "trips_index") == [
        ("2025-03", None)
    ]


def test_saved_report_matches_individual_job_outputs(spark, sample_tables, out_dir):
    data_dir = sample_tables / "sf0.01"
    summary = rows(exploration_report(spark, str(data_dir), out_dir=out_dir))
    assert len(summary) == 13
    for name, row_count, trips_total in summary:
        expected = run_query(data_dir, f"FROM ${name}")
        assert_tables_equal(
            spark.read.parquet(f"{out_dir}/exploration/{name}").toArrow(), expected
        )
        assert row_count == expected.num_rows
        assert trips_total == (
            sum(expected["trips"].to_pylist())
            if "trips" in expected.column_names
            else None
        )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    fares = np.r_[
        np.random.default_rng(1).lognormal(3, 1, 17_000),
        [math.inf] * 2_000,
        [math.nan] * 1_000,
    ]
    data_dir = town.build_input_folder(tmp_path, [trip(pulocationid=2, minutes=0.25)])
    for batch in np.array_split(np.random.default_rng(2).permutation(fares), 5):
        town.append_trips(data_dir, [trip(fare_amount=fare) for fare in batch])
    quantiles = {
        (row[0], row[2]): row[3:]
        for row in rows(approx_trip_quantiles(spark, data_dir))
    }
    trip_count, p50, p90, p99 = quantiles[1, "fare"]
    assert trip_count == len(fares)
    assert (
        p50 in fares
        and abs((fares <= p50).sum() - trip_count / 2) <= 0.005 * trip_count
    )
    assert p90 == math.inf and math.isnan(p99)
    assert quantiles[2, "minutes"] == (1, 0.25, 0.25, 0.25)


def test_approx_distinct_counts_are_within_five_percent(spark, sample_tables):
    data_dir = sample_tables / "sf0.1"
    exact_counts_sql = """
        SELECT coalesce(year_month, 'all') AS label, count(*) AS trips,
               count(DISTINCT (pulocationid, dolocationid)) AS routes, count(DISTINCT (pulocationid, hr)) AS zone_hours
        FROM $timed_trips GROUP BY ROLLUP (year_month) ORDER BY label
    """
    assert rows(approx_service_coverage(spark, str(data_dir))) == [
        (
            row["label"],
            row["trips"],
            pytest.approx(row["routes"], rel=0.05),
            pytest.approx(row["zone_hours"], rel=0.05),
        )
        for row in run_query(data_dir, exact_counts_sql).to_pylist()
    ]
