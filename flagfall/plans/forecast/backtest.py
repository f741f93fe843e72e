"""Backtest of naive demand forecasts over the full history, used as baselines for trained models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, trunc, when

from flagfall.dataset import Dataset
from flagfall.functions.clock import hour_start, year_month
from flagfall.operators.grids import study_months
from flagfall.operators.joins import spread
from flagfall.settings import DEFAULTS, Settings

# Each baseline predicts the mean of the zone's pickups at these lags, in hours.
BASELINES = {
    "last_hour": (1,),
    "last_week": (168,),
    "four_week_mean": (168, 336, 504, 672),
}


def forecast_baseline_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly error metrics for three baselines over all zone-hours. The first month is only used as history.

    The error can only be nonzero if the zone-hour or one of its lagged hours has trips. Each count is therefore
    exploded to the hours that depend on it, and the remaining empty zone-hours only contribute to the denominator.
    """
    lags = sorted({0}.union(*BASELINES.values()))
    errors = (
        Dataset(spark, data_dir, settings)
        .volumes("pulocationid", "hour_no")
        .transform(spread, "pulocationid", settings.last_zone)
        .selectExpr(
            "pulocationid", "hour_no", "trips", f"explode(array{tuple(lags)}) AS lag"
        )
        .groupBy("pulocationid", expr("hour_no + lag AS hour_no"))
        .agg(
            *(
                F.sum(_error_contribution(offsets) * col("trips")).alias(name)
                for name, offsets in BASELINES.items()
            )
        )
    )
    monthly_errors = errors.groupBy(
        trunc(hour_start().cast("date"), "MM").alias("month_start")
    ).agg(
        *(
            struct(
                expr(f"sum(abs({name})) AS absolute"),
                expr(f"sum({name} * {name}) AS squared"),
                expr(f"sum({name}) AS signed"),
            ).alias(name)
            for name in BASELINES
        )
    )
    months = study_months(spark, settings).filter(
        f"month_start > DATE '{settings.start}'"
    )
    zone_hour_count = expr(
        f"{24 * settings.last_zone}L * day(last_day(month_start)) AS zone_hours"
    )
    return (
        months.select("month_start", year_month(), zone_hour_count)
        .join(monthly_errors, "month_start", "left")
        .unpivot(
            ["year_month", "zone_hours"], list(BASELINES), "forecast_name", "error"
        )
        .selectExpr(
            "year_month",
            "forecast_name",
            "zone_hours",
            "coalesce(error.absolute, 0) / zone_hours AS mae",
            "sqrt(coalesce(error.squared, 0) / zone_hours) AS rmse",
            "coalesce(error.signed, 0) / zone_hours AS bias",
        )
    )


def _error_contribution(baseline_lags: Sequence[int]) -> Column:
    """Return one trip's contribution to the error (forecast minus actual) ``lag`` hours after its pickup hour."""
    return (
        when(col("lag") == 0, -1.0)
        .when(col("lag").isin(*baseline_lags), 1 / len(baseline_lags))
        .otherwise(0.0)
    )
