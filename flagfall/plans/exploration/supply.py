"""Cab supply estimated from concurrent trips, since trip records have no vehicle IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flagfall.dataset import Dataset
from flagfall.functions.clock import MICROS_PER_MINUTE, elapsed_micros, midnight_literal
from flagfall.schemas import PICKUP
from flagfall.settings import DEFAULTS, Settings

_MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
_TICKS_PER_MINUTE = 2 * MICROS_PER_MINUTE


def occupied_cabs_by_hour(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute total active trips, peak concurrency and mean concurrency for every hour of the study window.

    Uses a sweep line: each trip emits +1 at pickup and -1 at dropoff, however many hours it spans. The running total
    is computed in three stages: within each minute, across the minutes of each hour, and across hours. The row count
    at each stage is bounded by the time range and resolution, regardless of trip volume.
    """
    trips = Dataset(spark, data_dir, settings).trips.filter("trip_micros > 0")
    events = trips.withColumn(
        "start", elapsed_micros(midnight_literal(settings.start), PICKUP)
    ).selectExpr("stack(2, start, 1, start + trip_micros, -1) AS (micros, step)")
    # A tick is half a microsecond. Trips end one tick early to avoid overlapping a trip or hour starting at dropoff.
    tick_deltas = events.groupBy(expr("2 * micros + least(step, 0) AS tick")).agg(
        expr("sum(step) AS change")
    )
    # Repartition by minute before deriving the other columns. The first running total reuses this shuffle.
    spans = tick_deltas.repartition(expr(f"tick div {_TICKS_PER_MINUTE}")).selectExpr(
        "tick",
        "change",
        "change AS rise",
        "greatest(change, 0) AS starts",
        f"double(change) * ({_MICROS_PER_HOUR} - (tick % {2 * _MICROS_PER_HOUR} + 1) div 2) AS micros_left",
    )
    hourly = _merge_spans(_merge_spans(spans, _TICKS_PER_MINUTE), 60)
    dense_hourly = (
        spark.range(settings.hours, numPartitions=1)
        .toDF("tick")
        .join(hourly, "tick", "left")
        .fillna(0)
    )
    return dense_hourly.selectExpr(
        "*", "sum(change) OVER (ORDER BY tick) - change AS carried"
    ).selectExpr(
        f"{midnight_literal(settings.start)} + INTERVAL 1 HOUR * tick AS hr",
        "carried + starts AS active_trips",
        "carried + greatest(rise, 0) AS peak_cabs",
        f"carried + micros_left / {_MICROS_PER_HOUR} AS mean_cabs",
    )


def _merge_spans(spans: DataFrame, bucket_size: int) -> DataFrame:
    """Roll up spans into time buckets that are ``bucket_size`` times as long.

    ``change`` is the bucket's net change in active trips, and ``rise`` is its maximum cumulative change.
    """
    prior_change = "sum(change) OVER (PARTITION BY longer ORDER BY tick ROWS UNBOUNDED PRECEDING) - change"
    return (
        spans.selectExpr("*", f"tick div {bucket_size} AS longer")
        .withColumn("rise", expr(f"rise + {prior_change}"))
        .groupBy(col("longer").alias("tick"))
        .agg(
            F.max("rise").alias("rise"),
            *(F.sum(name).alias(name) for name in ("change", "starts", "micros_left")),
        )
    )
