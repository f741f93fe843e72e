"""Model for next-hour pickups in every zone.

Most zone-hours are empty, so a single zone is too sparse to estimate weather or holiday effects. The forecast is
therefore built top-down, as the product of four factors:

1. Typical citywide pickups for the hour of the week, scaled to the level of the last seven days.
2. A correction from a regression on calendar features, weather and recent deviations from that expected count.
3. The zone's typical share of citywide pickups for the hour of the week, shrunk towards its broader share if sparse.
4. The zone's drift from that share over the last four weeks, normalized so that the zones sum to the citywide total.

No trips are filtered out. The factors are medians, means of logarithms or means of hourly shares, which makes them
robust to spikes, such as a meter duplicating one record a million times. The model adapts to a sustained level shift
of any size within four days.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr

from flagfall import storage
from flagfall.functions.clock import first_hour
from flagfall.operators.context import join_hours
from flagfall.operators.grids import expand_by_values
from flagfall.operators.joins import broadcast_if_within_limit
from flagfall.operators.trailing import with_trailing_sums
from flagfall.plans.forecast.history import (
    CONTEXT_TERMS,
    LOOKBACK_HOURS,
    WEEK_HOURS,
    History,
)
from flagfall.plans.forecast.regression import fit_and_save, load_predictor

# Pseudocount added to both observed and expected trips to smooth their ratio towards 1.
_PRIOR_TRIPS = 20

# Weeks are assigned round-robin to this many groups for a median-of-means estimate of the typical count.
_WEEK_GROUPS = 11

_DAY_SPANS = tuple(range(24, WEEK_HOURS + 1, 24))

# The last 3, 6 and 24 hours each yield one regression feature: the median over three equal subwindows.
_TREND_SPANS = ((1, 2, 3), (2, 4, 6), (8, 16, 24))

_WEEKLY_PROFILE_SCHEMA = "week_hour int, usual_city double"
_SHARES_SCHEMA = (
    "pulocationid bigint, week_hour int, share double, baseline_trips double"
)


def train(history: History, path: str) -> None:
    """Fit the model to all of ``history`` and save it under ``path``."""
    city_totals = storage.materialize(_hourly_city_totals(history))
    weekly_profile = storage.replace_table(
        _weekly_profile(city_totals), f"{path}/usual_week"
    )
    training_df = _with_lag_features(city_totals, weekly_profile)
    storage.run_concurrently(
        city_totals.sparkSession,
        lambda: fit_and_save(
            training_df,
            "departure / evidence",
            _city_terms(),
            f"{path}/regression",
            weight="evidence",
        ),
        lambda: storage.replace_table(
            _zone_shares(history, city_totals, weekly_profile), f"{path}/zone_shares"
        ),
    )


def predict(history: History, path: str, start_date: date) -> DataFrame:
    """Forecast every zone-hour from ``start_date`` with the saved model, using only trips from earlier hours."""
    spark = history.cells.sparkSession
    settings = history.settings
    recent = history.leading_up_to(start_date)
    weekly_profile = spark.read.schema(_WEEKLY_PROFILE_SCHEMA).parquet(
        f"{path}/usual_week"
    )
    shares = spark.read.schema(_SHARES_SCHEMA).parquet(f"{path}/zone_shares")
    predicted_city = col("expected_city") * exp(
        load_predictor(f"{path}/regression", _city_terms())
    )
    city_forecasts = _with_lag_features(
        _hourly_city_totals(recent), weekly_profile
    ).select(
        "hour_no",
        "hr",
        "week_hour",
        "city_trips",
        # Weight each hour's shares by its typical trip count, conditional on having at least one trip.
        expr("IF(city_trips > 0, usual_city / -expm1(-usual_city), 0) AS hour_weight"),
        predicted_city.alias("predicted_city"),
    )
    cells = (
        join_hours(
            recent.with_empty_cells(first_hour(start_date) - LOOKBACK_HOURS).cells,
            city_forecasts,
            settings,
        )
        .join(
            broadcast_if_within_limit(shares, WEEK_HOURS * settings.last_zone),
            ["pulocationid", "week_hour"],
        )
        .selectExpr(
            "*",
            "hour_weight * share AS expected",
            "hour_weight * trips / greatest(city_trips, 1) AS observed",
        )
    )
    drift = _smoothed_ratio_sql(
        f"observed_{LOOKBACK_HOURS}h", f"expected_{LOOKBACK_HOURS}h"
    )
    return (
        with_trailing_sums(
            cells, ["pulocationid"], ["observed", "expected"], [LOOKBACK_HOURS]
        )
        .filter(f"hour_no >= {first_hour(start_date)}")
        .withColumn("weight", expr(f"share * {drift}"))
        .selectExpr(
            "pulocationid",
            "hour_no",
            "hr",
            "trips AS actual_trips",
            "predicted_city * weight / sum(weight) OVER (PARTITION BY hour_no) AS predicted_trips",
            "baseline_trips",
        )
    )


def _hourly_city_totals(history: History) -> DataFrame:
    totals = history.cells.groupBy("hour_no").agg(expr("sum(trips) AS city_trips"))
    return history.hours.join(totals, "hour_no", "left").fillna({"city_trips": 0})


def _weekly_profile(city_totals: DataFrame) -> DataFrame:
    """Estimate typical pickups by hour of week, normalizing by each week's median daily total to control for growth."""
    with_weekly_level = (
        city_totals.selectExpr(
            "week_hour",
            "city_trips",
            f"hour_no div {WEEK_HOURS} AS week",
            "hour_no div 24 AS day",
        )
        .repartition("week")
        .selectExpr("*", "sum(city_trips) OVER (PARTITION BY week, day) AS day_trips")
        .selectExpr("*", "1 + median(day_trips) OVER (PARTITION BY week) AS level")
    )
    # The median of a Poisson count is about 1/6 below its mean.
    group_rates = with_weekly_level.groupBy(
        "week_hour", expr(f"week % {_WEEK_GROUPS}")
    ).agg(
        expr("(sum(city_trips) + 1 / 6) / sum(level) AS rate"),
        expr("avg(level) AS level"),
    )
    return group_rates.groupBy("week_hour").agg(
        expr("median(rate) * avg(level) AS usual_city")
    )


def _with_lag_features(city_totals: DataFrame, weekly_profile: DataFrame) -> DataFrame:
    """Add ``expected_city`` (the profile scaled to the past week), the log residual ``departure`` and its rolling sums.

    Smoothing shrinks the residual by the factor ``evidence``, which is near 0 at low volume and near 1 at high volume.
    """
    series = city_totals.join(
        broadcast_if_within_limit(weekly_profile, WEEK_HOURS), "week_hour"
    )
    daily_sums = zip(
        _period_sums_sql("city_trips", _DAY_SPANS),
        _period_sums_sql("usual_city", _DAY_SPANS),
    )
    level = _median_sql(
        [f"({observed} + 1) / ({expected} + 1)" for observed, expected in daily_sums]
    )
    residuals = (
        with_trailing_sums(series, [], ["city_trips", "usual_city"], _DAY_SPANS)
        .selectExpr(*series.columns, f"usual_city * {level} AS expected_city")
        .selectExpr(
            "*",
            f"ln({_smoothed_ratio_sql('city_trips', 'expected_city')}) AS departure",
            f"expected_city / (expected_city + {_PRIOR_TRIPS}) AS evidence",
        )
    )
    return with_trailing_sums(
        residuals, [], ["departure"], sorted(set().union(*_TREND_SPANS))
    )


def _city_terms() -> list[str]:
    return [
        *CONTEXT_TERMS,
        *(
            f"{_median_sql(_period_sums_sql('departure', spans))} / {spans[0]}"
            for spans in _TREND_SPANS
        ),
    ]


def _zone_shares(
    history: History, city_totals: DataFrame, weekly_profile: DataFrame
) -> DataFrame:
    """Compute each zone's ``share`` of citywide pickups by hour of week, and its hour-of-day mean as a baseline."""
    week_hours = city_totals.groupBy("week_hour", "day_part", "hour_of_day").agg(
        expr("count(*) AS occurrences"), expr("sum(log1p(city_trips)) AS slot_weight")
    )
    zone_counts = (
        join_hours(history.cells, city_totals, history.settings)
        .groupBy("pulocationid", "week_hour")
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(log1p(city_trips) * trips / city_trips) AS weight"),
        )
    )
    expected_trips = (
        "coalesce(try_divide(weight, slot_weight), 0) * usual_city * occurrences"
    )
    # Add a pseudocount of 0.5 per zone, split across the week, so zones without trips still get a nonzero forecast.
    grid = (
        expand_by_values(
            week_hours, "pulocationid", range(1, history.settings.last_zone + 1)
        )
        .join(broadcast_if_within_limit(weekly_profile, WEEK_HOURS), "week_hour")
        .join(zone_counts, ["pulocationid", "week_hour"], "left")
        .fillna(0)
        .selectExpr("*", f"{expected_trips} + 0.5D / {WEEK_HOURS} AS n")
        .selectExpr("*", "sum(n) OVER (PARTITION BY week_hour) AS city")
    )
    over_zone, over_day_part, over_hour = (
        f"OVER (PARTITION BY pulocationid{keys})"
        for keys in ("", ", day_part", ", hour_of_day")
    )
    return (
        grid.selectExpr(
            "*", f"sum(n) {over_zone} / sum(city) {over_zone} AS zone_share"
        )
        .selectExpr(
            "*",
            f"zone_share * {_smoothed_ratio_sql(f'sum(n) {over_day_part}', f'zone_share * sum(city) {over_day_part}')} AS part_share",
        )
        .selectExpr(
            "bigint(pulocationid) AS pulocationid",
            "week_hour",
            f"part_share * {_smoothed_ratio_sql('n', 'part_share * city')} AS share",
            f"sum(trips) {over_hour} / sum(occurrences) {over_hour} AS baseline_trips",
        )
    )


def _smoothed_ratio_sql(observed: str, expected: str) -> str:
    return f"({observed} + {_PRIOR_TRIPS}) / ({expected} + {_PRIOR_TRIPS})"


def _period_sums_sql(column: str, spans: tuple[int, ...]) -> list[str]:
    """Return SQL for consecutive period sums by differencing the column's trailing sums over increasing ``spans``."""
    return [
        f"({longer} - {shorter})"
        for shorter, longer in pairwise(["0", *(f"{column}_{span}h" for span in spans)])
    ]


def _median_sql(exprs: list[str]) -> str:
    return f"sort_array(array({', '.join(exprs)}))[{len(exprs) // 2}]"
