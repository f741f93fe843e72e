"""Interrupted time series: estimate the structural break at the toll start, controlling for the pre-existing trend."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from flagfall.dataset import Dataset
from flagfall.functions.numeric import finite_or_null
from flagfall.operators.joins import join_zones
from flagfall.operators.regression import fit_series
from flagfall.operators.volumes import roll_up_volumes
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.weather import MEASURES

# Maximum lag, in days, over which errors may be autocorrelated.
_SERIAL_LAGS = 28


def toll_interrupted_series(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress each borough's daily pickups on a trend, weekdays, and level and slope changes at the toll start."""
    return borough_breaks(
        Dataset(spark, data_dir, settings).named_volumes("pickup_date"), settings
    )


def borough_breaks(volumes: DataFrame, settings: Settings) -> DataFrame:
    """Fit a segmented regression per borough from volumes by ``pickup_borough`` and ``pickup_date``.

    Days without trips count as 0. ``naive_change`` is the unadjusted difference in means, which confounds a steady
    trend with the effect.
    """
    daily_volumes = roll_up_volumes(
        volumes.filter("pickup_borough IS NOT NULL"),
        "pickup_borough",
        _day_index(settings),
    )
    days_before = settings.days_before_toll
    days_after = settings.days_after_toll
    boroughs = daily_volumes.groupBy("pickup_borough").agg(
        F.expr("map_from_entries(collect_list(struct(t, trips))) AS trips_by_day"),
        F.expr(
            f"sum(trips / IF(t >= {days_before}, {days_after}, -{days_before})) AS naive_change"
        ),
    )
    observations = boroughs.selectExpr(
        "*", f"explode(sequence(0, {settings.days - 1})) AS t"
    ).selectExpr(
        "pickup_borough", "naive_change", "t", "coalesce(trips_by_day[t], 0D) AS y"
    )
    return fit_series(
        observations,
        ["pickup_borough", "naive_change"],
        _segmented_regression_terms(settings),
    ).selectExpr(
        "pickup_borough",
        "coefficient.trend AS pre_slope",
        "coefficient.jump AS level_change",
        "coefficient.bend AS slope_change",
        "std_error.jump AS level_change_se",
        "std_error.bend AS slope_change_se",
        "naive_change",
    )


def controlled_breaks(
    days: DataFrame, zones: DataFrame, hours: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate the level change in the daily difference between treated and control zones for each outcome.

    Differencing cancels citywide shocks. The regression also controls for a linear trend between the groups and for
    differences in their response to weekdays, holidays and weather.
    """
    group_volumes = roll_up_volumes(
        join_zones(days, zones, settings).filter("treated IS NOT NULL"),
        "pickup_date",
        "treated",
    )
    outcome_exprs = {
        "trips": "ln(trips)",
        "fares": "ln(fares)",
        "distance": "miles / trips",
        "minutes": "minutes / trips",
        "fare": "fares / trips",
    }
    daily_differences = group_volumes.groupBy("pickup_date").agg(
        *(
            F.expr(
                f"max({expr}) FILTER (WHERE treated) - max({expr}) FILTER (WHERE NOT treated) AS {name}"
            )
            for name, expr in outcome_exprs.items()
        )
    )
    covariates = hours.groupBy(F.expr("date(hr) AS pickup_date"), "is_holiday").agg(
        *(avg(finite_or_null(name)).alias(name) for name in MEASURES)
    )
    observations = (
        daily_differences.unpivot("pickup_date", list(outcome_exprs), "outcome", "y")
        .filter(finite_or_null("y").isNotNull())
        .join(covariates, "pickup_date")
        .select("*", _day_index(settings))
    )
    terms = {
        name: term
        for name, term in _segmented_regression_terms(settings).items()
        if name != "bend"
    }
    terms |= {"holiday": "is_holiday", "no_weather": "temperature_2m IS NULL"}
    terms |= {f"mean_{name}": f"coalesce({name}, 0)" for name in MEASURES}
    fits = fit_series(observations, ["outcome"], terms, _SERIAL_LAGS)
    return fits.selectExpr(
        "outcome", "coefficient.jump AS effect", "std_error.jump AS std_error"
    )


def _day_index(settings: Settings) -> Column:
    return F.expr(f"datediff(pickup_date, DATE '{settings.start}') AS t")


def _segmented_regression_terms(settings: Settings) -> Mapping[str, str]:
    toll_day = settings.days_before_toll
    weekday_dummies = {
        f"weekday_{offset}": f"t % 7 = {offset}" for offset in range(1, 7)
    }
    return {
        "trend": "t",
        "jump": f"t >= {toll_day}",
        "bend": f"greatest(t - {toll_day}, 0)",
    } | weekday_dummies
