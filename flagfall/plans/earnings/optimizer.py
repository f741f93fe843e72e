"""Recommend where an empty cab should go next by ranking reachable zones on forecast demand and fares."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.frames import union_all
from flagfall.functions.clock import first_hour
from flagfall.functions.numeric import finite_or_null
from flagfall.operators.joins import join_zones
from flagfall.plans.earnings.market import (
    CabEconomics,
    market_totals,
    possible_moves,
    typical_rides,
)
from flagfall.plans.earnings.valuation import FORECAST_SCENARIOS, Valuation
from flagfall.plans.forecast import demand, fares
from flagfall.plans.forecast.history import History, stored_history
from flagfall.plans.forecast.next_hour import to_hour_number, recent_months
from flagfall.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)


def driver_earnings_optimizer(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    economics: CabEconomics = CabEconomics(),
) -> DataFrame:
    """Rank the top three moves by risk-adjusted net earnings per hour for every zone and hour of the last month.

    Models are trained on earlier months and saved in ``models``, and each hour's forecasts use only prior trips.
    Recommendations are saved as ``advice``. ``advice_backtest`` evaluates the top-ranked moves and a stay-put baseline
    against the actuals for the arrival hour.
    """
    data = Dataset(spark, data_dir, settings)
    folder = storage.output_folder(spark, out_dir)
    model_dir = f"{folder}/models"
    with _market_history(data) as (totals, history), storage.scratch_tables(
        spark
    ) as save:
        _train_models(data, totals, history, model_dir)
        valuation = Valuation(spark, model_dir, settings, economics)
        forecasts = save(_load_forecasts(history, model_dir, settings.last_month))
        best_moves = save(valuation.best_moves(forecasts))
        tables = {
            "advice": _format_recommendations(best_moves, data),
            "advice_backtest": _backtest(valuation, forecasts, best_moves),
        }
        saved_tables = storage.replace_tables(tables, folder)
    for row in saved_tables["advice_backtest"].collect():
        log.info(
            "The policy '%s' would have netted $%.2f per hour",
            row.policy,
            row.realized_net_per_hour,
        )
    return saved_tables["advice"]


def advise_next_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    hour: datetime,
    settings: Settings = DEFAULTS,
    economics: CabEconomics = CabEconomics(),
) -> DataFrame:
    """Return recommendations for every zone in one local ``hour``, using the optimizer's saved ``models``.

    Runs inference only and reads just the most recent weeks of trips. ``economics`` may differ from the training run.
    """
    data = Dataset(spark, data_dir, recent_months(hour, settings))
    with stored_history(data) as history:
        hour_forecasts = _load_forecasts(history, model_dir, hour.date()).filter(
            f"hour_no = {to_hour_number(hour)}"
        )
        forecasts = storage.materialize(hour_forecasts)
    return _format_recommendations(
        Valuation(spark, model_dir, settings, economics).best_moves(forecasts), data
    )


def train_advisor(data: Dataset, model_dir: str) -> None:
    """Train and save the optimizer's models without backtesting on the last month."""
    with _market_history(data) as (totals, history):
        _train_models(data, totals, history, model_dir)


@contextmanager
def _market_history(data: Dataset) -> Iterator[tuple[DataFrame, History]]:
    with storage.scratch_tables(data.spark) as save:
        totals = save(market_totals(data))
        with stored_history(data, totals.filter("hour_no IS NOT NULL")) as history:
            yield totals, history


def _train_models(
    data: Dataset, totals: DataFrame, history: History, model_dir: str
) -> None:
    """Train on all but the last month. Only the exact median route durations require a second scan of the trips."""
    train_history = history.before(data.settings.last_month)
    storage.run_concurrently(
        data.spark,
        lambda: demand.train_intervals(train_history, model_dir),
        lambda: fares.train_intervals(train_history, model_dir),
        lambda: storage.replace_table(
            typical_rides(totals, train_history), f"{model_dir}/rides"
        ),
        lambda: storage.replace_table(
            possible_moves(data, totals), f"{model_dir}/moves"
        ),
    )


def _load_forecasts(history: History, model_dir: str, start_date: date) -> DataFrame:
    """Return point forecasts, interval bounds and actuals for the pickups and mean fare of every zone and hour."""
    pickups, mean_fares = storage.run_concurrently(
        history.cells.sparkSession,
        lambda: demand.predict_intervals(history, model_dir, start_date),
        lambda: fares.predict_intervals(
            history.with_empty_cells(first_hour(start_date)), model_dir, start_date
        ),
    )
    join_keys = ["pulocationid", "hour_no", "hr"]
    measure_cols = [
        f"{scenario}_{measure}"
        for scenario in (*FORECAST_SCENARIOS, "actual")
        for measure in ("trips", "fare")
    ]
    return pickups.join(mean_fares, join_keys).select(*join_keys, *measure_cols)


def _format_recommendations(best_moves: DataFrame, data: Dataset) -> DataFrame:
    zone_names = data.zone_lookup.toDF(
        "target_zone", "target_borough", "target_zone_name"
    )
    enriched_moves = join_zones(
        best_moves, zone_names, data.settings, on="target_zone"
    ).drop("hour_no")
    return enriched_moves.selectExpr(
        "current_zone", "hr", "zone_rank", "* EXCEPT (current_zone, hr, zone_rank)"
    )


def _backtest(
    valuation: Valuation, forecasts: DataFrame, best_moves: DataFrame
) -> DataFrame:
    policy_moves = union_all(
        best_moves.filter("zone_rank = 1").withColumn(
            "policy", lit("follow the advice")
        ),
        valuation.all_moves(forecasts)
        .filter("target_zone = current_zone")
        .withColumn("policy", lit("stay put")),
    )
    return (
        valuation.realized(policy_moves, forecasts)
        .groupBy("policy")
        .agg(
            count("*").alias("moves"),
            avg("predicted_net_per_hour").alias("predicted_net_per_hour"),
            avg(finite_or_null("realized_net_per_hour")).alias("realized_net_per_hour"),
        )
    )
