"""Rolling-origin backtest that measures how forecast error varies by season."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.frames import union_all
from flagfall.plans.forecast import demand, fares
from flagfall.plans.forecast.history import History, stored_history
from flagfall.settings import DEFAULTS, Settings, add_months


def forecast_rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    origins: Sequence[date] = (),
) -> DataFrame:
    """Refit the demand and fare models on the pickups before each origin and evaluate on the month starting there.

    The default origins are the last month of the study window and the months three, six and nine months earlier. Each
    origin's models and forecasts are saved under ``backtest/<origin>``.
    """
    origins = sorted(set(origins)) or [
        add_months(settings.last_month, -offset) for offset in (9, 6, 3, 0)
    ]
    if not all(
        origin.day == 1 and settings.start < origin < settings.end for origin in origins
    ):
        raise ValueError(
            "An origin must be the first day of a month of the study window, other than its first month"
        )
    folder = f"{storage.output_folder(spark, out_dir)}/backtest"
    with stored_history(Dataset(spark, data_dir, settings)) as history:
        tasks = [
            partial(_score, history.before(add_months(origin, 1)), f"{folder}/{origin}")
            for origin in origins
        ]
        return union_all(*storage.run_concurrently(spark, *tasks))


def _score(history: History, folder: str) -> DataFrame:
    (demand_forecasts, demand_rmse), (fare_forecasts, fare_mae) = (
        storage.run_concurrently(
            history.cells.sparkSession,
            partial(demand.score_last_month, history, folder),
            partial(fares.score_last_month, history, folder),
        )
    )
    return demand_forecasts.join(fare_forecasts, ["pulocationid", "hr"], "left").select(
        lit(history.settings.last_month).alias("origin"),
        "pulocationid",
        "hr",
        "actual_trips",
        "predicted_trips",
        "actual_fare",
        "predicted_fare",
        lit(demand_rmse).alias("demand_rmse"),
        lit(fare_mae).cast("double").alias("fare_mae"),
    )
