"""Production forecasting: monthly training and hourly inference from saved models."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.frames import literal_table
from flagfall.functions.clock import first_hour
from flagfall.plans.forecast import demand, demand_model, fare_model, fares
from flagfall.plans.forecast.backtest import BASELINES
from flagfall.plans.forecast.history import LOOKBACK_HOURS, History, stored_history
from flagfall.settings import DEFAULTS, Settings, add_months


def train_forecast_models(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Train the demand, fare and interval models on the full study window and save them under ``models``."""
    model_dir = f"{storage.output_folder(spark, out_dir)}/models"
    with stored_history(Dataset(spark, data_dir, settings)) as history:
        storage.run_concurrently(
            spark,
            lambda: demand_model.train(history, f"{model_dir}/demand"),
            lambda: fare_model.train(history, f"{model_dir}/fares"),
            lambda: demand.train_intervals(history, model_dir),
            lambda: fares.train_intervals(history, model_dir),
        )
    return literal_table(
        spark, [(model_dir, settings.end)], "model_dir string, trained_until date"
    )


def forecast_next_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    hour: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast every zone's pickups and mean fare for ``hour`` (local time), with 90% intervals, from saved models.

    ``model_dir`` is the output of ``train_forecast_models`` and is only read; no models are refitted. For
    comparison, ``baseline_trips`` is the zone's mean count at the same hour of the week over the last four weeks.
    """
    with stored_history(
        Dataset(spark, data_dir, recent_months(hour, settings))
    ) as history:
        return storage.materialize(_apply_models(history, model_dir, hour))


def recent_months(hour: datetime, settings: Settings) -> Settings:
    """Return settings with the study window replaced by the months covering ``hour`` and its lookback period."""
    day = hour.date()
    return replace(
        settings,
        start=add_months(day - timedelta(hours=LOOKBACK_HOURS), 0),
        end=add_months(day, 1),
    )


def to_hour_number(hour: datetime) -> int:
    return first_hour(hour.date()) + hour.hour


def _apply_models(history: History, model_dir: str, hour: datetime) -> DataFrame:
    day, hour_no = hour.date(), to_hour_number(hour)
    filled_history = history.with_empty_cells(hour_no)
    forecasts = storage.run_concurrently(
        history.cells.sparkSession,
        lambda: (
            demand_model.predict(history, f"{model_dir}/demand", day),
            "hr",
            "predicted_trips",
        ),
        lambda: (
            demand.predict_intervals(history, model_dir, day),
            "lower_trips",
            "upper_trips",
        ),
        lambda: (
            fare_model.predict(filled_history, f"{model_dir}/fares", day),
            "predicted_fare",
        ),
        lambda: (
            fares.predict_intervals(filled_history, model_dir, day),
            "lower_fare",
            "upper_fare",
        ),
    )
    lags = BASELINES["four_week_mean"]
    lagged_cells = history.cells.filter(
        col("hour_no").isin([hour_no - lag for lag in lags])
    )
    zone_forecasts = lagged_cells.groupBy("pulocationid").agg(
        expr(f"sum(trips) / {len(lags)} AS baseline_trips")
    )
    for forecast, *columns in forecasts:
        hour_forecast = forecast.filter(f"hour_no = {hour_no}").select(
            "pulocationid", *columns
        )
        zone_forecasts = zone_forecasts.join(hour_forecast, "pulocationid", "right")
    return zone_forecasts.fillna({"baseline_trips": 0}).selectExpr(
        "pulocationid", "hr", "* EXCEPT (pulocationid, hr)"
    )
