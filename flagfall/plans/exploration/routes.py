"""Route and trip distribution statistics: medians, quantiles and distinct counts that handle zone skew efficiently."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.functions.clock import MICROS_PER_MINUTE, year_month
from flagfall.operators.medians import middle_values
from flagfall.schemas import MONTH_COLUMNS
from flagfall.session import clone_session
from flagfall.settings import DEFAULTS, Settings

# Accuracy for percentile_approx. The relative rank error within a group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Log2 of the number of HyperLogLog registers for distinct counts, giving a standard error of 0.8%.
_SKETCH_BITS = 14


def zone_route_matrix(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trip count, mean fare, mean distance and exact median duration per route, before and after the toll."""
    keys = ("pulocationid", "dolocationid", "post_congestion_pricing")
    trips = Dataset(spark, data_dir, settings).trips
    route_stats = middle_values(
        trips,
        keys,
        "trip_micros",
        2 * settings.last_zone**2,
        ("fare_amount", "trip_distance"),
    )
    return route_stats.selectExpr(
        *keys,
        "n AS trips",
        "fare_amount / n AS avg_fare",
        "trip_distance / n AS avg_distance_mi",
        f"(lower_middle + upper_middle) / {2 * MICROS_PER_MINUTE} AS median_minutes",
    )


def approx_trip_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of fare, distance and duration per zone and toll period.

    The sketches have a fixed size and are merged across tasks. They cannot order NaN, so NaN is encoded as infinity
    and infinity as the largest finite double before aggregation. Both are decoded in the result.
    """
    keys = ("pulocationid", "post_congestion_pricing")
    measures = {
        "fare": "fare_amount",
        "distance": "trip_distance",
        "minutes": "trip_minutes",
    }
    max_double = f"{sys.float_info.max}D"
    infinity = "double('Infinity')"
    quantile_exprs = [expr(f"""
            transform(
                percentile_approx(
                    IF(isnan({column}), {infinity}, least({column}, {max_double})),
                    array(0.5, 0.9, 0.99),
                    {_QUANTILE_ACCURACY}),
                q -> CASE q WHEN {infinity} THEN double('NaN') WHEN {max_double} THEN {infinity} ELSE q END
            ) AS {name}
        """) for name, column in measures.items()]
    # Raise the per-task group limit (128 by default) so Spark does not fall back to sort-based aggregation.
    hash_agg_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * settings.last_zone + 1
        )
    }
    quantiles = (
        Dataset(clone_session(spark, hash_agg_conf), data_dir, settings)
        .trips.groupBy(*keys)
        .agg(expr("count(*) AS trips"), *quantile_exprs)
        .unpivot([*keys, "trips"], list(measures), "measure", "q")
        .selectExpr(
            *keys, "measure", "trips", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
    path = f"{storage.scratch_folder(spark)}/quantiles"
    quantiles.write.parquet(path)
    return spark.read.schema(quantiles.schema).parquet(path)


def approx_service_coverage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct counts of routes and zone-hours served per month and for the full study window (``all``).

    The overall counts are computed by merging the monthly sketches, which avoids a second scan of the trips.
    """
    distinct_keys = {"routes": "dolocationid", "zone_hours": "hour_no"}
    sketches = [
        expr(
            f"hll_sketch_agg({key} * {settings.last_zone} + pulocationid, {_SKETCH_BITS}) AS {name}"
        )
        for name, key in distinct_keys.items()
    ]
    return (
        Dataset(spark, data_dir, settings)
        .trips.groupBy(*MONTH_COLUMNS)
        .agg(expr("count(*) AS trips"), *sketches)
        .withColumn("year_month", explode(array(year_month(), lit("all"))))
        .groupBy("year_month")
        .agg(
            expr("sum(trips) AS trips"),
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in distinct_keys
            ),
        )
    )
