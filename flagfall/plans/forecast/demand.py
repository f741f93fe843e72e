"""Next-hour pickup forecasts for every zone, evaluated on the last month of the study window."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.plans.forecast.demand_model import predict, train
from flagfall.plans.forecast.history import History, stored_history
from flagfall.plans.forecast.intervals import (
    error_bounds,
    error_percentiles,
    log_coverage,
)
from flagfall.settings import DEFAULTS, Settings, add_months

log = logging.getLogger(__name__)

# Counts near zero are skewed and large ones are not, so bucket forecasts by magnitude for calibration.
_SIZE_BUCKET_SQL = "floor(2 * log2(predicted_trips))"

# Median of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_MEDIAN = 0.455


def forecast_zone_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Train the demand model on all but the last month, save it, and forecast that month one hour ahead."""
    with stored_history(Dataset(spark, data_dir, settings)) as history:
        forecasts, _ = score_last_month(history, storage.output_folder(spark, out_dir))
    return forecasts.select("pulocationid", "hr", "actual_trips", "predicted_trips")


def forecast_demand_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute a 90% prediction interval for the pickups in each zone-hour of the last month."""
    model_dir = f"{storage.output_folder(spark, out_dir)}/models"
    with stored_history(Dataset(spark, data_dir, settings)) as history:
        train_intervals(history.before(settings.last_month), model_dir)
        intervals = storage.materialize_as_parquet(
            predict_intervals(history, model_dir, settings.last_month)
        )
    log_coverage(intervals, "trips")
    return intervals.select(
        "pulocationid", "hr", "actual_trips", "lower_trips", "upper_trips"
    )


def score_last_month(history: History, folder: str) -> tuple[DataFrame, float]:
    """Train on all but the last month, save that month's forecasts, and return them with their RMSE."""
    test_month = history.settings.last_month
    model_path = f"{folder}/models/demand"
    train(history.before(test_month), model_path)
    forecasts = storage.replace_table(
        predict(history, model_path, test_month), f"{folder}/forecasts/demand"
    )
    metrics = forecasts.selectExpr(
        *(
            f"sqrt(avg(pow({prefix}_trips - actual_trips, 2)))"
            for prefix in ("predicted", "baseline")
        )
    ).first()
    log.info(
        "Root mean squared error of demand from %s: %.4f, against %.4f for the hour-of-day mean",
        test_month,
        *metrics,
    )
    return forecasts, metrics[0]


def train_intervals(history: History, model_dir: str) -> None:
    """Train with the last month held out, calibrate on the holdout errors, and save the model and calibration."""
    holdout_start = add_months(history.settings.end, -1)
    path = f"{model_dir}/demand_intervals"
    train(history.before(holdout_start), path)
    with storage.scratch_tables(history.cells.sparkSession) as save:
        forecasts = save(predict(history, path, holdout_start))
        dispersion = _estimate_dispersion(forecasts)
        scaled_error = f"(actual_trips - predicted_trips) / {_stddev_sql(dispersion)}"
        buckets = forecasts.groupBy(expr(f"{_SIZE_BUCKET_SQL} AS size_class")).agg(
            *error_percentiles(scaled_error)
        )
        storage.replace_table(
            buckets.withColumn("dispersion", lit(dispersion)), f"{path}/calibration"
        )


def predict_intervals(history: History, model_dir: str, start_date: date) -> DataFrame:
    """Forecast from ``start_date`` with the saved interval model, adding ``lower_trips`` and ``upper_trips``."""
    path = f"{model_dir}/demand_intervals"
    calibration = history.cells.sparkSession.read.parquet(f"{path}/calibration")
    stddev = _stddev_sql(calibration.first().dispersion)
    bound_cols = {
        f"{side}_trips": expr(
            f"greatest(floor(predicted_trips + {stddev} * {bound} + 0.5), 0D)"
        )
        for side, bound in error_bounds().items()
    }
    forecasts = predict(history, path, start_date).withColumn(
        "size_class", expr(_SIZE_BUCKET_SQL)
    )
    return (
        forecasts.join(calibration, "size_class", "left")
        .withColumns(bound_cols)
        .drop(*calibration.columns)
    )


def _estimate_dispersion(forecasts: DataFrame) -> float:
    """Estimate Poisson overdispersion, (variance - mean) / mean^2, as a median weighted towards high-volume hours."""
    variance = f"pow(actual_trips - predicted_trips, 2) / {_CHI_SQUARED_MEDIAN}"
    dispersion = (
        f"rint(1e4 * ({variance} - predicted_trips) / pow(predicted_trips, 2)) / 1e4"
    )
    return forecasts.selectExpr(
        f"greatest(percentile({dispersion}, 0.5, floor(pow(predicted_trips, 2))), 0)"
    ).first()[0]


def _stddev_sql(dispersion: float) -> str:
    return f"sqrt(predicted_trips + {dispersion}D * pow(predicted_trips, 2))"
