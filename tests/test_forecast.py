"""Tests for forecast holdout accuracy, data leakage, and the recommendations built on the forecasts."""

import math
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.linalg import norm

from flagfall import storage
from flagfall.frames import literal_table
from flagfall.operators.ranking import top_per_group
from flagfall.plans.earnings.optimizer import (
    CabEconomics,
    advise_next_hour,
    driver_earnings_optimizer,
)
from flagfall.plans.earnings.valuation import Valuation
from flagfall.plans.forecast.demand import (
    forecast_demand_intervals,
    forecast_zone_demand,
)
from flagfall.plans.forecast.fares import forecast_fare_intervals, forecast_zone_fares
from flagfall.plans.forecast.next_hour import forecast_next_hour, train_forecast_models
from flagfall.plans.forecast.rolling import forecast_rolling_backtest
from flagfall.schemas import DROPOFF, PICKUP
from flagfall.settings import Settings
from tests import town
from tests.compare import assert_tables_equal, run_query, rows
from tests.town import trip

SETTINGS = Settings(start=date(2025, 1, 1), end=date(2025, 7, 1), last_zone=5)
HOURS = [
    datetime(2025, 1, 1) + timedelta(hours=offset) for offset in range(SETTINGS.hours)
]
RAIN = np.random.default_rng(7).random(len(HOURS)) < 0.15
WEATHER = [
    town.weather_response(
        1,
        [f"{hour:%Y-%m-%dT%H:%M}" for hour in HOURS],
        precipitation=(RAIN * 1.0).tolist(),
    )
]


@pytest.fixture(scope="module")
def busy_trips() -> list[dict]:
    """Generate trips whose demand varies by hour of day and doubles in rain.

    Zone 3 has the highest fares, zone 4 has low demand and zone 5 has no trips.
    """
    rng = np.random.default_rng(8)
    trips = [trip(fare_amount=math.nan), trip(fare_amount=1e300)]
    for hour, is_raining in zip(HOURS, RAIN):
        for zone, (rate, median_fare) in {
            1: (8, 12),
            2: (3, 12),
            3: (5, 50),
            4: (0.2, 12),
        }.items():
            count = rng.poisson(
                rate * (1.2 + math.sin(hour.hour / 4)) * (1 + is_raining)
            )
            for fare, dropoff_zone in zip(
                rng.lognormal(math.log(median_fare), 0.3, count),
                rng.integers(1, 5, count),
            ):
                trips.append(
                    trip(
                        str(hour),
                        pulocationid=zone,
                        dolocationid=dropoff_zone,
                        fare_amount=fare,
                    )
                )
    return trips


@pytest.fixture(scope="module")
def busy_town(busy_trips, tmp_path_factory) -> str:
    return town.build_input_folder(
        tmp_path_factory.mktemp("busy"), busy_trips, weather_responses=WEATHER
    )


def training_counts(trips: list[dict]) -> pd.DataFrame:
    """Return trip counts with one row per training hour and one column per zone."""
    trips_pdf = pd.DataFrame(trips)
    counts = pd.crosstab(trips_pdf[PICKUP], trips_pdf.pulocationid).reindex(
        index=HOURS, columns=range(1, 6), fill_value=0
    )
    return counts[counts.index < "2025-06-01"]


def interval_score(actual, lower, upper) -> float:
    return np.mean(
        upper
        - lower
        + 20 * (np.maximum(lower - actual, 0) + np.maximum(actual - upper, 0))
    )


def test_demand_model_beats_hour_of_day_mean(spark, busy_trips, busy_town):
    forecast = (
        forecast_zone_demand(spark, busy_town, settings=SETTINGS).toArrow().to_pandas()
    )
    counts = training_counts(busy_trips)
    baseline = (
        counts.groupby(counts.index.hour)
        .mean()
        .to_numpy()[forecast.hr.dt.hour, forecast.pulocationid - 1]
    )
    assert (
        len(forecast) == 5 * 720
        and np.isfinite(forecast.predicted_trips).all()
        and forecast.predicted_trips.min() >= 0
    )
    assert norm(forecast.predicted_trips - forecast.actual_trips) < 0.8 * norm(
        baseline - forecast.actual_trips
    )
    assert forecast.predicted_trips.sum() == pytest.approx(
        forecast.actual_trips.sum(), rel=0.05
    )


def test_demand_forecast_is_robust_to_duplicate_trip_spikes(
    spark, busy_trips, busy_town, tmp_path
):
    duplicates = [trip("2025-04-08 09:00"), trip("2025-06-03 09:00")] * (
        len(busy_trips) // 4
    )
    modified_dir = town.build_input_folder(
        tmp_path, busy_trips + duplicates, weather_responses=WEATHER
    )
    before, after = (
        rows(forecast_zone_demand(spark, data_dir, settings=SETTINGS))
        for data_dir in (busy_town, modified_dir)
    )
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], rel=0.25
    )


@pytest.mark.parametrize(
    "since",
    [datetime(2025, 4, 1), datetime(2025, 6, 1)],
    ids=["in training", "after it"],
)
def test_demand_forecast_adapts_to_20x_level_shift(spark, busy_trips, tmp_path, since):
    downsampled = [
        record
        for i, record in enumerate(busy_trips)
        if record[PICKUP] >= since or i % 20 == 0
    ]
    forecast = forecast_zone_demand(
        spark,
        town.build_input_folder(tmp_path, downsampled, weather_responses=WEATHER),
        settings=SETTINGS,
    )
    predicted, actual = forecast.selectExpr(
        "sum(predicted_trips)", "sum(actual_trips)"
    ).first()
    assert predicted == pytest.approx(actual, rel=0.25)


def test_all_forecasts_beat_baselines_at_100k_trips_per_month(spark, tmp_path):
    """Sample trips independently across 263 heavily skewed zones, with daily and weekly seasonality, trend and rain."""
    rng = np.random.default_rng(9)
    hours = pd.DatetimeIndex(HOURS)
    settings = replace(SETTINGS, last_zone=263)
    demand_factor = (
        (1.2 + np.sin(hours.hour / 4))
        * np.where(hours.weekday >= 5, 0.7, 1.1)
        * (1 + 0.3 * RAIN)
    )
    base_rates = 16 / np.arange(1, 264)
    median_fares = rng.uniform(10, 50, 263)
    counts = rng.poisson(
        np.outer(demand_factor * np.linspace(0.9, 1.2, len(hours)), base_rates)
    )
    hour, zone = np.divmod(np.repeat(np.arange(counts.size), counts.ravel()), 263)
    trip_fares = rng.lognormal(np.log(median_fares[zone]), 0.5)
    timestamps = hours.to_numpy("datetime64[us]")[hour]
    zone_columns = dict.fromkeys(
        ("pulocationid", "dolocationid"), zone.astype(np.int32) + 1
    )
    data_dir = town.build_input_folder(tmp_path, weather_responses=WEATHER)
    trips = pa.table(
        {
            PICKUP: timestamps,
            DROPOFF: timestamps,
            "fare_amount": trip_fares,
            "trip_distance": trip_fares / 5,
            **zone_columns,
        }
    )
    pq.write_table(trips, f"{data_dir}/trips_v3.parquet/many.parquet")

    jobs = (
        forecast_zone_demand,
        forecast_demand_intervals,
        forecast_zone_fares,
        forecast_fare_intervals,
    )
    results = storage.run_concurrently(
        spark, *(partial(job, spark, data_dir, settings=settings) for job in jobs)
    )
    demand, demand_bounds, fares, fare_bounds = (
        result.toArrow().to_pandas() for result in results
    )
    is_training = hours < "2025-06-01"
    train_counts = counts[is_training]
    train_fares = (
        pd.Series(trip_fares)[is_training[hour]]
        .groupby((263 * hour + zone)[is_training[hour]])
        .mean()
    )

    actual = demand.actual_trips
    hourly_means = train_counts.reshape(-1, 24, 263).mean(axis=0)
    assert actual.sum() >= 100_000 and demand.predicted_trips.sum() == pytest.approx(
        actual.sum(), rel=0.05
    )
    baseline = hourly_means[demand.hr.dt.hour, demand.pulocationid - 1]
    assert norm(demand.predicted_trips - actual) < 0.97 * norm(baseline - actual)

    actual = demand_bounds.actual_trips
    lower = demand_bounds.lower_trips
    upper = demand_bounds.upper_trips
    baseline = np.quantile(train_counts, [0.05, 0.95], axis=0, method="inverted_cdf")[
        :, demand_bounds.pulocationid - 1
    ]
    assert actual.between(lower, upper).mean() >= 0.87
    assert interval_score(actual, lower, upper) < interval_score(actual, *baseline)

    actual = fares.actual_fare
    assert (fares.predicted_fare - actual).abs().mean() < 0.9 * (
        train_fares.mean() - actual
    ).abs().mean()

    actual = fare_bounds.actual_fare
    lower = fare_bounds.lower_fare
    upper = fare_bounds.upper_fare
    assert 0.85 <= actual.between(lower, upper).mean() <= 0.95
    assert interval_score(actual, lower, upper) < interval_score(
        actual, *np.quantile(train_fares, [0.05, 0.95])
    )


def test_demand_model_is_no_worse_than_baseline_on_sparse_data(spark, sample_tables):
    data_dir = sample_tables / "sf0.001"
    forecast = forecast_zone_demand(spark, str(data_dir)).toArrow().to_pandas()
    trips = run_query(
        data_dir,
        "SELECT pulocationid, pickup_hour FROM $timed_trips WHERE hr < '2026-05-01'",
    ).to_pandas()
    means = (
        np.bincount(24 * trips.pulocationid + trips.pickup_hour, minlength=24 * 264)
        / 1216
    )
    baseline = means[24 * forecast.pulocationid + forecast.hr.dt.hour]
    assert len(forecast) == 263 * 744
    assert norm(forecast.predicted_trips - forecast.actual_trips) < 1.01 * norm(
        baseline - forecast.actual_trips
    )


@pytest.mark.parametrize(
    "copies", [0, 300_000], ids=["plain", "burst in the calibration month"]
)
def test_demand_intervals_meet_coverage_and_beat_per_zone_percentiles(
    spark, busy_trips, tmp_path, copies
):
    data_dir = town.build_input_folder(
        tmp_path,
        busy_trips + [trip("2025-05-06 09:00")] * copies,
        weather_responses=WEATHER,
    )
    intervals = (
        forecast_demand_intervals(spark, data_dir, settings=SETTINGS)
        .toArrow()
        .to_pandas()
    )
    percentiles = np.quantile(
        training_counts(busy_trips), [0.05, 0.95], axis=0, method="inverted_cdf"
    )
    lower, upper = percentiles[:, intervals.pulocationid - 1]
    assert intervals.lower_trips.between(0, intervals.upper_trips).all()
    assert (
        intervals.actual_trips.between(
            intervals.lower_trips, intervals.upper_trips
        ).mean()
        >= 0.87
    )
    actual = intervals.actual_trips
    assert interval_score(
        actual, intervals.lower_trips, intervals.upper_trips
    ) < interval_score(actual, lower, upper)


@pytest.fixture(scope="module")
def training_fares(sample_tables) -> np.ndarray:
    sql = "SELECT avg(fare_amount) FROM $timed_trips WHERE hr < '2026-05-01' GROUP BY pulocationid, hr"
    return run_query(sample_tables / "sf0.01", sql)[0].to_numpy()


def test_fare_model_beats_global_mean(spark, sample_tables, training_fares):
    forecast = (
        forecast_zone_fares(spark, str(sample_tables / "sf0.01")).toArrow().to_pandas()
    )
    actual = forecast.actual_fare
    assert len(forecast) >= 1000
    assert (forecast.predicted_fare - actual).abs().mean() < 0.8 * (
        training_fares.mean() - actual
    ).abs().mean()


def test_fare_intervals_meet_coverage_and_beat_global_percentiles(
    spark, sample_tables, training_fares
):
    intervals = (
        forecast_fare_intervals(spark, str(sample_tables / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    actual = intervals.actual_fare
    baseline = np.quantile(training_fares, [0.05, 0.95], method="inverted_cdf")
    assert (
        0.85
        <= actual.between(intervals.lower_fare, intervals.upper_fare).mean()
        <= 0.95
    )
    assert interval_score(
        actual, intervals.lower_fare, intervals.upper_fare
    ) < interval_score(actual, *baseline)


@pytest.mark.parametrize(
    "job, column",
    [
        (forecast_zone_demand, "predicted_trips"),
        (forecast_demand_intervals, "upper_trips"),
        (forecast_zone_fares, "predicted_fare"),
        (forecast_fare_intervals, "upper_fare"),
    ],
)
def test_forecast_has_no_leakage_from_target_hour_or_later(
    spark, busy_trips, busy_town, tmp_path, job, column
):
    cutoff = datetime(2025, 6, 10, 8)
    future_trips = [
        trip(str(hour), pulocationid=zone, fare_amount=900.0)
        for hour in HOURS
        if hour >= cutoff
        for zone in (1, 5)
    ]
    modified_dir = town.build_input_folder(
        tmp_path, busy_trips + future_trips, weather_responses=WEATHER
    )
    before, after = (
        job(spark, data_dir, settings=SETTINGS)
        .toArrow()
        .to_pandas()
        .set_index(["hr", "pulocationid"])[column]
        for data_dir in (busy_town, modified_dir)
    )
    assert np.isfinite(after).all()
    expected = before.sort_index().loc[:cutoff]
    np.testing.assert_allclose(after[expected.index], expected, rtol=1e-6)


def test_next_hour_forecast_from_saved_models_matches_batch_forecast(
    spark, busy_trips, busy_town, tmp_path
):
    hour = datetime(2025, 6, 1, 8)
    training_run = train_forecast_models(
        spark, busy_town, settings=replace(SETTINGS, end=date(2025, 6, 1))
    ).first()
    history_dir = town.build_input_folder(
        tmp_path,
        [record for record in busy_trips if record[PICKUP] < hour],
        weather_responses=WEATHER,
    )
    live = forecast_next_hour(
        spark,
        history_dir,
        model_dir=training_run.model_dir,
        hour=hour,
        settings=SETTINGS,
    )
    live = live.toArrow().to_pandas().set_index("pulocationid").sort_index()
    weekly_lags = training_counts(busy_trips).loc[
        [hour - timedelta(weeks=lag) for lag in range(1, 5)]
    ]
    assert live.baseline_trips.tolist() == weekly_lags.mean().tolist()

    jobs = (
        forecast_zone_demand,
        forecast_demand_intervals,
        forecast_zone_fares,
        forecast_fare_intervals,
    )
    for result in storage.run_concurrently(
        spark, *(partial(job, spark, busy_town, settings=SETTINGS) for job in jobs)
    ):
        batch = (
            result.where(f"hr = TIMESTAMP_NTZ '{hour}'")
            .drop("hr")
            .toArrow()
            .to_pandas()
            .set_index("pulocationid")
        )
        common_columns = batch.columns.intersection(live.columns)
        assert len(batch) and len(common_columns)
        np.testing.assert_allclose(
            live.loc[batch.index, common_columns], batch[common_columns], atol=1e-6
        )


def test_rolling_backtest_scores_each_origin_as_holdout_month(spark, busy_town):
    origins = [date(2025, 4, 1), date(2025, 6, 1)]
    backtest = forecast_rolling_backtest(
        spark, busy_town, settings=SETTINGS, origins=origins
    )
    april = forecast_zone_demand(
        spark, busy_town, settings=replace(SETTINGS, end=date(2025, 5, 1))
    )
    assert_tables_equal(
        backtest.where("month(origin) = 4").select(april.columns).toArrow(),
        april.toArrow(),
    )
    for origin, fold in backtest.toArrow().to_pandas().groupby("origin"):
        assert len(fold) == 5 * 720 and set(fold.hr.dt.month) == {origin.month}
        assert fold.predicted_fare.isna().equals(fold.actual_trips == 0)
        assert fold.demand_rmse.unique() == pytest.approx(
            [norm(fold.predicted_trips - fold.actual_trips) / 60]
        )
        assert fold.fare_mae.unique() == pytest.approx(
            [(fold.predicted_fare - fold.actual_fare).abs().mean()]
        )


@pytest.fixture(scope="module")
def optimized(spark, busy_town, tmp_path_factory):
    """Run the optimizer and return its recommendations and output directory."""
    out_dir = str(tmp_path_factory.mktemp("optimized"))
    return (
        driver_earnings_optimizer(spark, busy_town, settings=SETTINGS, out_dir=out_dir),
        out_dir,
    )


def test_next_hour_recommendations_from_saved_models_match_batch_output(
    spark, busy_trips, optimized, tmp_path
):
    (recommendations, out_dir), hour = optimized, datetime(2025, 6, 20, 17)
    history_dir = town.build_input_folder(
        tmp_path,
        [record for record in busy_trips if record[PICKUP] < hour],
        weather_responses=WEATHER,
    )
    live = advise_next_hour(
        spark, history_dir, model_dir=f"{out_dir}/models", hour=hour, settings=SETTINGS
    )
    assert_tables_equal(
        live.toArrow(), recommendations.where(f"hr = TIMESTAMP_NTZ '{hour}'").toArrow()
    )


def test_recommends_distant_non_adjacent_zone_when_profitable(spark, tmp_path):
    """The island, zone 5, is 25 minutes from zone 1 and 95 from zone 4, and its fares are ten times theirs."""
    routes = [(1, 5, 25, 12.0), (5, 1, 25, 120.0), (4, 1, 70, 12.0)]
    trips = [
        trip(
            str(hour),
            minutes,
            pulocationid=pickup_zone,
            dolocationid=dropoff_zone,
            fare_amount=fare,
        )
        for hour in HOURS
        for pickup_zone, dropoff_zone, minutes, fare in routes * 3
    ]
    top_ranked = driver_earnings_optimizer(
        spark, town.build_input_folder(tmp_path, trips), settings=SETTINGS
    ).where("zone_rank = 1")
    moves = top_ranked.select(
        "current_zone", "target_zone", "drive_minutes", "hours_ahead"
    ).distinct()
    assert rows(moves.where("current_zone IN (1, 4)")) == [
        (1, 5, 25.0, 0),
        (4, 5, 95.0, 2),
    ]


def test_threshold_pruning_preserves_ranks_and_realized_earnings_use_arrival_hour(
    spark, out_dir
):
    rng = np.random.default_rng(3)
    zones = range(1, 21)
    moves = [
        (src, dst, float(rng.integers(9) * 10), False)
        for src in zones
        for dst in zones
        if rng.random() < src / 20
    ]
    schema = "current_zone long, target_zone long, route_minutes double, enters_toll_area boolean"
    literal_table(spark, moves, schema).write.parquet(f"{out_dir}/moves")
    ride_exprs = [
        "10D AS ride_minutes",
        "0D AS ride_miles",
        "0D AS tip_rate",
        "0D AS rivals",
        "1D + id % 5 AS usual_pickups",
    ]
    rides = spark.range(20 * 48).selectExpr(
        "id div 48 + 1 AS pulocationid", "id % 48 AS day_part", *ride_exprs
    )
    rides.write.parquet(f"{out_dir}/rides")
    forecasts = spark.range(20 * 4).selectExpr(
        "id div 4 + 1 AS pulocationid",
        "id % 4 AS hour_no",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 HOUR * (id % 4) AS hr",
        *(
            f"double(id % 3) AS {prefix}_trips"
            for prefix in ("predicted", "lower", "upper")
        ),
        *(
            f"double(id % 7 * 5) AS {prefix}_fare"
            for prefix in ("predicted", "lower", "upper")
        ),
        "6D AS actual_trips",
        "100D * (id % 4) AS actual_fare",
    )
    valuation = Valuation(
        spark, out_dir, Settings(last_zone=20), CabEconomics(cost_per_mile=0.5)
    )
    order_by = "cautious_net_per_hour DESC, drive_minutes, target_zone"
    unpruned = top_per_group(
        valuation.all_moves(forecasts),
        ["hour_no", "current_zone"],
        order_by,
        3,
        "zone_rank",
    )
    assert rows(valuation.best_moves(forecasts), *unpruned.columns) == rows(unpruned)
    one_hour_moves = valuation.realized(
        valuation.all_moves(forecasts).where("drive_minutes = 60"), forecasts
    )
    assert rows(
        one_hour_moves.select("hour_no", "realized_net_per_hour").distinct()
    ) == [(0, 70.5), (1, 145.5), (2, 220.5)]


def test_optimizer_recommends_most_profitable_zone_and_beats_stay_put_baseline(
    spark, optimized
):
    recommendations = optimized[0].toArrow().to_pandas()
    out_dir = optimized[1]
    top_ranked = recommendations[recommendations.zone_rank == 1]
    assert len(top_ranked) == 5 * 720
    assert set(top_ranked[top_ranked.current_zone <= 4].target_zone) == {3}
    assert set(recommendations[recommendations.current_zone == 5].target_zone) == {5}
    assert recommendations.cautious_net_per_hour.between(
        recommendations.lower_net_per_hour,
        recommendations.predicted_net_per_hour + 1e-9,
    ).all()
    ranked = (
        recommendations.sort_values("zone_rank")
        .groupby(["current_zone", "hr"])
        .cautious_net_per_hour
    )
    assert ranked.is_monotonic_decreasing.all()
    realized = dict(
        rows(
            spark.read.parquet(f"{out_dir}/advice_backtest"),
            "policy",
            "realized_net_per_hour",
        )
    )
    assert realized["follow the advice"] > 1.2 * realized["stay put"]


def test_high_repositioning_cost_keeps_cabs_in_current_zone(spark, busy_town):
    recommendations = driver_earnings_optimizer(
        spark,
        busy_town,
        settings=SETTINGS,
        economics=CabEconomics(empty_speed_mph=2_000),
    )
    assert recommendations.where(
        "zone_rank = 1 AND target_zone != current_zone"
    ).isEmpty()
