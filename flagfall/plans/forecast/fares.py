"""Next-hour mean fare forecasts per pickup zone, evaluated on the last month of the study window."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.plans.forecast.fare_model import predict, train
from flagfall.plans.forecast.history import History, stored_history
from flagfall.plans.forecast.intervals import (
    error_bounds,
    error_percentiles,
    log_coverage,
)
from flagfall.settings import DEFAULTS, Settings, add_months

log = logging.getLogger(__name__)

# Only zone-hours with trips have a fare, so a single month would give too small a calibration set.
_CALIBRATION_MONTHS = 3


def forecast_zone_fares(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Train the fare model on all but the last month, save it, and forecast that month's zone-hours that have trips."""
    with stored_history(Dataset(spark, data_dir, settings)) as history:
        forecasts, _ = score_last_month(history, storage.output_folder(spark, out_dir))
    return forecasts.select(
        "pulocationid", "hr", "trips", "actual_fare", "predicted_fare"
    )


def forecast_fare_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute a 90% prediction interval for the mean fare of each zone-hour with trips in the last month."""
    model_dir = f"{storage.output_folder(spark, out_dir)}/models"
    with stored_history(Dataset(spark, data_dir, settings)) as history:
        train_intervals(history.before(settings.last_month), model_dir)
        intervals = storage.materialize(
            predict_intervals(history, model_dir, settings.last_month)
        )
    log_coverage(intervals, "fare")
    return intervals.select(
        "pulocationid", "hr", "actual_fare", "lower_fare", "upper_fare"
    )


def score_last_month(history: History, folder: str) -> tuple[DataFrame, float | None]:
    """Train on all but the last month, save that month's forecasts, and return them with their MAE."""
    test_month = history.settings.last_month
    model_path = f"{folder}/models/fares"
    train(history.before(test_month), model_path)
    forecasts = storage.replace_table(
        predict(history, model_path, test_month), f"{folder}/forecasts/fares"
    )
    metrics = forecasts.selectExpr(
        *(
            f"avg(abs({prefix}_fare - actual_fare))"
            for prefix in ("predicted", "baseline")
        )
    ).first()
    log.info(
        "Mean absolute error of fares from %s: %s, against %s for the overall mean",
        test_month,
        *metrics,
    )
    return forecasts, metrics[0]


def train_intervals(history: History, model_dir: str) -> None:
    """Train with the last months held out, calibrate on the holdout errors, and save the model and calibration."""
    holdout_start = add_months(history.settings.end, -_CALIBRATION_MONTHS)
    path = f"{model_dir}/fare_intervals"
    train(history.before(holdout_start), path)
    calibration = predict(history, path, holdout_start).agg(
        *error_percentiles("(level - predicted_level) / spread")
    )
    storage.replace_table(calibration, f"{path}/calibration")


def predict_intervals(history: History, model_dir: str, start_date: date) -> DataFrame:
    """Apply the interval model to ``history.cells`` from ``start_date``, adding ``lower_fare`` and ``upper_fare``."""
    path = f"{model_dir}/fare_intervals"
    calibration = history.cells.sparkSession.read.parquet(f"{path}/calibration")
    lower, upper = calibration.selectExpr(*error_bounds().values()).first()
    return predict(history, path, start_date).selectExpr(
        "*",
        f"greatest(expm1(predicted_level + spread * ({lower}D)), 0) AS lower_fare",
        f"greatest(expm1(predicted_level + spread * ({upper}D)), 0) AS upper_fare",
    )
