"""Test the estimators that have no reference SQL query against NumPy and synthetic data with known effects."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from flagfall.frames import literal_table
from flagfall.plans.impact.differences import (
    toll_difference_in_differences,
    toll_effect_bootstrap,
)
from flagfall.plans.impact.study import toll_impact_study
from flagfall.plans.impact.synthetic_control import toll_synthetic_control
from flagfall.plans.impact.time_series import toll_interrupted_series
from flagfall.plans.impact.trip_patterns import toll_trip_pattern_effect
from flagfall.plans.impact.verdicts import assign_verdicts
from flagfall.settings import Settings
from tests import town
from tests.compare import assert_tables_equal, run_query, rows
from tests.town import trip


def test_interrupted_time_series_matches_least_squares(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    trips = run_query(
        data_dir,
        "SELECT pickup_borough, pickup_date - DATE '2023-01-01' AS t FROM $named_trips",
    ).to_pandas()
    t = np.arange(1247)
    x = np.column_stack(
        [
            np.ones(1247),
            t,
            t >= 735,
            (t >= 735) * (t - 735),
            *(t % 7 == day for day in range(6)),
        ]
    )
    expected = []
    for borough, days in trips.groupby("pickup_borough").t:
        y = np.bincount(days, minlength=1247)
        coefficients, (rss,), *_ = np.linalg.lstsq(x, y)
        std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / 1237)
        expected.append(
            pytest.approx(
                (
                    borough,
                    *coefficients[1:4],
                    *std_errors[2:4],
                    y[735:].mean() - y[:735].mean(),
                )
            )
        )
    assert rows(toll_interrupted_series(spark, str(data_dir))) == expected


def test_trip_pattern_effects_match_iterative_trip_level_demeaning(
    spark, sample_tables
):
    data_dir = sample_tables / "sf0.01"
    trips = run_query(
        data_dir, "FROM $flagged_trips WHERE pickup_is_crz_zone IS NOT NULL"
    ).to_pandas(date_as_object=False)
    treated = trips.pickup_is_crz_zone & trips.post_congestion_pricing
    values = trips[["trip_distance", "fare_amount", "trip_minutes"]].assign(
        treated=treated * 1.0
    )
    for key in ["pulocationid", "pickup_date"] * 20:
        values -= values.groupby(trips[key]).transform("mean")
    effects = values.treated @ values / (values.treated @ values.treated)
    assert rows(toll_trip_pattern_effect(spark, str(data_dir))) == [
        (outcome, pytest.approx(effect, rel=1e-9), len(trips), treated.sum())
        for outcome, effect in zip(("distance", "fare", "minutes"), effects)
    ]


def test_bootstrap_is_deterministic_and_matches_larger_numpy_bootstrap(
    spark, sample_tables
):
    data_dir = sample_tables / "sf0.01"
    zone_change_sql = """
        SELECT treated, avg(trips) FILTER (week >= 105) - avg(trips) FILTER (week < 105) AS change
        FROM $zone_weeks GROUP BY pulocationid, treated ORDER BY pulocationid
    """
    changes = run_query(data_dir, zone_change_sql).to_pandas()
    controls, treated = (
        group.to_numpy() for _, group in changes.groupby("treated").change
    )
    rng = np.random.default_rng(0)
    replicates = np.subtract(
        *(
            rng.choice(group, (50_000, len(group))).mean(axis=1)
            for group in (treated, controls)
        )
    )

    result = toll_effect_bootstrap(spark, str(data_dir)).first()
    assert result.effect == pytest.approx(treated.mean() - controls.mean())
    assert result.std_error == pytest.approx(replicates.std(), rel=0.1)
    expected_ci = np.percentile(replicates, [2.5, 97.5])
    assert [result.ci_low, result.ci_high] == pytest.approx(
        expected_ci, abs=0.3 * replicates.std()
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert toll_effect_bootstrap(other_session, str(data_dir)).first() == result


def test_impact_study_recovers_known_effects_and_flags_pre_trend(
    spark, tmp_path, out_dir
):
    """Simulate a toll that cuts trips by 30% and adds a mile to each, with a rising duration pre-trend in tolled zones."""
    settings = Settings(start=date(2024, 5, 1), end=date(2025, 9, 1))
    rng = np.random.default_rng(6)
    trips = []
    for zone in range(1, 25):
        for day in range(settings.days):
            tolled = zone <= 12
            treated = tolled and day >= settings.days_before_toll
            pickup = str(datetime(2024, 5, 1, 12) + timedelta(day))
            for noise in rng.uniform(
                -1, 1, (rng.poisson(5 * (0.7 if treated else 1)), 3)
            ):
                trip_fields = {
                    "trip_distance": 3 + treated + noise[0],
                    "fare_amount": 15 + noise[1],
                }
                trips.append(
                    trip(
                        pickup,
                        10 + 0.01 * day * tolled + noise[2],
                        pulocationid=zone,
                        **trip_fields,
                    )
                )
    data_dir = town.build_input_folder(
        tmp_path,
        trips,
        zone_lookup=[
            (zone, "Manhattan" if zone <= 18 else "Queens", f"Zone {zone}")
            for zone in range(1, 25)
        ],
        zone_shapes=[
            (zone, zone, [[town.ZONE_RINGS[1 if zone <= 12 else 4]]])
            for zone in range(1, 25)
        ],
    )
    verdicts = toll_impact_study(spark, data_dir, settings=settings, out_dir=out_dir)
    by_outcome = {row.outcome: row for row in verdicts.collect()}
    assert {outcome: row.verdict for outcome, row in by_outcome.items()} == {
        "trips": "decrease",
        "fares": "decrease",
        "distance": "increase",
        "minutes": "confounded by an earlier trend",
        "fare": "no detectable effect",
    }
    assert by_outcome["trips"].percent_change == pytest.approx(-30, abs=3)
    assert by_outcome["distance"].effect == pytest.approx(1, abs=0.05)
    assert (
        by_outcome["minutes"].pre_trend_passed,
        by_outcome["minutes"].pre_trend_tests,
    ) == (False, 7)
    assert (
        spark.read.parquet(f"{out_dir}/impact/event_study").count()
        == 5 * settings.months
    )


def test_impact_study_uses_all_clean_trips_and_placebo_dates(
    spark, sample_tables, out_dir
):
    data_dir = str(sample_tables / "sf0.1")
    assert run_query(
        data_dir, "FROM $clean_trips WHERE trip_distance > 200 OR fare_amount > 1000"
    ).num_rows
    verdicts = toll_impact_study(spark, data_dir, out_dir=out_dir)
    assert rows(verdicts, "placebo_tests", "pre_trend_tests") == [(7, 23)] * 5
    saved = spark.read.parquet(f"{out_dir}/impact/difference_in_differences")
    assert_tables_equal(
        saved.toArrow(), toll_difference_in_differences(spark, data_dir).toArrow()
    )
    pattern_effects = dict(
        rows(spark.read.parquet(f"{out_dir}/impact/trip_patterns"), "outcome", "effect")
    )
    assert pattern_effects == pytest.approx(
        dict(rows(toll_trip_pattern_effect(spark, data_dir), "outcome", "effect"))
    )


@pytest.mark.parametrize(
    "estimates, verdict",
    [
        ([("adjusted", -0.9, 0.1)], "decrease"),
        ([("adjusted", -1.0, 0.1), ("cross_check", 0.5, 0.1)], "estimators disagree"),
        ([("adjusted", -0.3, 0.1)], "estimators disagree"),
        ([("adjusted", -0.7, 0.5)], "not confirmed by both designs"),
        (
            [("adjusted", -0.1, 0.1), ("placebo", 0.3, 0.1)],
            "confounded by an earlier trend",
        ),
        (
            [("adjusted", -0.1, 0.1), ("pre_trend", 0.21, 0.1)],
            "confounded by an earlier trend",
        ),
        (
            [("adjusted", -0.7, 0.5), *[("pre_trend", 0.21, 0.1)] * 3],
            "not confirmed by both designs",
        ),
        ([("adjusted", float("nan"), 0.1), ("pre_trend", 0.3, 0.1)], "not estimable"),
    ],
)
def test_significant_main_estimate_must_pass_robustness_checks(
    spark, estimates, verdict
):
    records = [
        ("trips", *estimate)
        for estimate in (("main", -1.0, 0.1), ("placebo", 0.0, 0.1), *estimates)
    ]
    estimates_df = literal_table(
        spark, records, "outcome string, role string, effect double, std_error double"
    )
    verdicts = dict(
        rows(assign_verdicts(estimates_df, max_tests=3), "outcome", "verdict")
    )
    assert (verdicts["trips"], verdicts["fares"]) == (verdict, "not estimable")


def test_synthetic_control_weights_satisfy_kkt_conditions(
    spark, sample_tables, out_dir
):
    data_dir = sample_tables / "sf0.01"
    series = (
        toll_synthetic_control(spark, str(data_dir), out_dir=out_dir)
        .toArrow()
        .sort_by("week_start")
        .to_pandas()
    )
    saved = (
        spark.read.parquet(f"{out_dir}/synthetic_control_weights")
        .toArrow()
        .sort_by("pulocationid")
        .to_pandas()
    )
    panel = run_query(
        data_dir, "FROM $zone_weeks JOIN $crz_zone_flags USING (pulocationid)"
    ).to_pandas()
    actual = panel[panel.treated].groupby("week").trips.mean().to_numpy()
    donors = panel[panel.crz_overlap_fraction == 0].pivot(
        index="week", columns="pulocationid", values="trips"
    )
    donors = donors.loc[:, donors[:105].sum() > 0]
    weights = saved.weight.to_numpy()

    assert saved.pulocationid.tolist() == donors.columns.tolist()
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    gap = actual - saved.constant[0] - donors.to_numpy() @ weights
    np.testing.assert_allclose(series.gap, gap, atol=1e-9)
    assert (series.week_start[0], series.effect[0]) == (
        date(2023, 1, 1),
        pytest.approx(gap[105:].mean()),
    )
    gradient = 0.01 * weights - donors.to_numpy()[:105].T @ gap[:105] / 105
    assert gap[:105].mean() == pytest.approx(0, abs=1e-9)
    np.testing.assert_allclose(gradient[weights > 0], gradient.min(), atol=1e-9)
