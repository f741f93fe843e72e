"""Model for the next-hour mean fare in each pickup zone.

The target is ln(1 + fare). This limits the influence of outliers and keeps the forecast close to the median, which
minimizes absolute error. The typical log fare per zone and day part is a shrinkage estimate. It is then corrected by
a regression on calendar features, weather and the zone's recent deviations from that estimate.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log1p

from flagfall import storage
from flagfall.functions.clock import first_hour
from flagfall.functions.numeric import finite_or_null
from flagfall.operators.grids import expand_by_values, zone_ids
from flagfall.operators.joins import broadcast_if_within_limit
from flagfall.operators.trailing import with_trailing_sums
from flagfall.plans.forecast.history import (
    CONTEXT_TERMS,
    DAY_PARTS,
    LOOKBACK_HOURS,
    History,
)
from flagfall.plans.forecast.regression import fit_and_save, load_predictor

# Prior weight, in zone-hours, that shrinks a group's mean towards the broader mean when data is sparse.
_PRIOR_CELLS = 10

# Fares vary far less between a zone's day parts than between zones, so day parts get a stronger prior.
_PRIOR_PART_CELLS = 50

# Keeps the standard deviation positive even if all observed fares are equal.
_PRIOR_VARIANCE = 0.25

_LAG_HOURS = (3, 24, LOOKBACK_HOURS)
_TERMS = (
    *CONTEXT_TERMS,
    *(
        f"departure_{span}h / (observed_{span}h + {_PRIOR_CELLS})"
        for span in _LAG_HOURS
    ),
)


def train(history: History, path: str) -> None:
    """Fit the model to all of ``history`` and save it under ``path``."""
    profile = storage.replace_table(_daily_profile(history), f"{path}/profile")
    training_df = _with_deviations(history, profile).filter("departure IS NOT NULL")
    fit_and_save(training_df, "departure", _TERMS, f"{path}/regression")


def predict(history: History, path: str, start_date: date) -> DataFrame:
    """Forecast ``history.cells`` from ``start_date`` with the saved model, using only trips from earlier hours."""
    profile = history.cells.sparkSession.read.parquet(f"{path}/profile")
    return (
        _with_deviations(history.leading_up_to(start_date), profile)
        .filter(f"hour_no >= {first_hour(start_date)}")
        .withColumn(
            "predicted_level",
            col("usual_level") + load_predictor(f"{path}/regression", _TERMS),
        )
        .selectExpr(
            "pulocationid",
            "hour_no",
            "hr",
            "trips",
            "mean_fare AS actual_fare",
            "greatest(expm1(predicted_level), 0) AS predicted_fare",
            "baseline_fare",
            "level",
            "predicted_level",
            "spread",
        )
    )


def _with_fare_level(history: History) -> DataFrame:
    """Add the log fare ``level``, which is null for zone-hours with no trips or a non-finite fare."""
    return history.cells_in_context().withColumn(
        "level", log1p(finite_or_null("mean_fare"))
    )


def _daily_profile(history: History) -> DataFrame:
    """Compute ``usual_level``, the standard deviation ``spread`` and the baseline fare per zone and day part."""
    fare_stats = (
        _with_fare_level(history)
        .groupBy("pulocationid", "day_part")
        .agg(
            expr("count(level) AS n"),
            expr("avg(level) AS mean"),
            expr("count(level) * var_pop(level) AS squares"),
            expr("greatest(count(level) - 1, 0) AS freedom"),
            expr("sum(expm1(level)) AS fares"),
        )
    )
    grid = expand_by_values(
        zone_ids(fare_stats.sparkSession, history.settings),
        "day_part",
        range(DAY_PARTS),
    )
    dense_stats = storage.materialize(
        grid.join(fare_stats, ["pulocationid", "day_part"], "left").fillna(0)
    )
    city_level, city_variance, baseline_fare = dense_stats.selectExpr(
        "coalesce(try_divide(sum(n * mean), sum(n)), 0)",
        f"(sum(squares) + {_PRIOR_VARIANCE}) / (sum(freedom) + 1)",
        "coalesce(try_divide(sum(fares), sum(n)), 0)",
    ).first()

    over_zone = "OVER (PARTITION BY pulocationid)"
    over_day_part = "OVER (PARTITION BY day_part)"
    return (
        dense_stats.selectExpr(
            "*",
            f"{_shrunk_mean_sql(f'sum(n * mean) {over_day_part}', f'sum(n) {over_day_part}', f'{city_level}D')} AS part_level",
        )
        .selectExpr(
            "*",
            f"part_level + {_shrunk_mean_sql(f'sum(n * (mean - part_level)) {over_zone}', f'sum(n) {over_zone}', '0')} AS zone_level",
            f"{_shrunk_mean_sql(f'sum(squares) {over_zone}', f'sum(freedom) {over_zone}', f'{city_variance}D')} AS zone_variance",
        )
        .selectExpr(
            "pulocationid",
            "day_part",
            f"{_shrunk_mean_sql('n * mean', 'n', 'zone_level', _PRIOR_PART_CELLS)} AS usual_level",
            f"sqrt({_shrunk_mean_sql('squares', 'freedom', 'zone_variance', _PRIOR_PART_CELLS)}) AS spread",
            f"{baseline_fare}D AS baseline_fare",
        )
    )


def _shrunk_mean_sql(
    total: str, count: str, prior_mean: str, prior_weight: int = _PRIOR_CELLS
) -> str:
    return f"({total} + {prior_weight} * {prior_mean}) / ({count} + {prior_weight})"


def _with_deviations(history: History, profile: DataFrame) -> DataFrame:
    """Add ``departure``, the deviation from the typical log fare, and its trailing sums per zone."""
    profile_lookup = broadcast_if_within_limit(
        profile, DAY_PARTS * history.settings.last_zone
    )
    cells = _with_fare_level(history).join(profile_lookup, ["pulocationid", "day_part"])
    deviations = cells.selectExpr(
        "*", "level - usual_level AS departure", "int(level IS NOT NULL) AS observed"
    )
    return with_trailing_sums(
        deviations, ["pulocationid"], ["departure", "observed"], _LAG_HOURS
    )
