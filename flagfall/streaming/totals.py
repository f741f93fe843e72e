"""Streaming aggregations over incoming trips, upserted into output tables.

Spark's state store holds the running totals and emits those updated by each micro-batch, which are then upserted by
key. The rows are totals rather than increments, so replaying a batch after a restart is idempotent.

There is no watermark, because late rows must always be counted and rows dated years ahead would advance it too far.
State is still bounded: by the number of zone-hours in the window for one job, and by the number of files for the other.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, year

from flagfall import storage
from flagfall.functions.clock import hour_number, hour_start, year_month
from flagfall.operators.cleaning import filter_clean, outcome_counts, cleaning_rules
from flagfall.schemas import PICKUP
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.inputs import CURRENT_LAYOUT, TableFolder
from flagfall.sources.listing import file_month
from flagfall.sources.upsert import upsert
from flagfall.streaming.runner import DEFAULT_STREAM_OPTIONS, Pace, run_stream

log = logging.getLogger(__name__)


def stream_zone_hour_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain running pickup counts and fare totals per zone and hour in ``live_demand``."""
    raw_df = TableFolder(spark, data_dir).raw_trip_stream(
        [CURRENT_LAYOUT], pace.max_files_per_batch
    )
    return _upsert_streaming_totals(
        zone_hour_totals(raw_df, settings),
        ("pulocationid", "hr"),
        "trips",
        out_dir,
        "live_demand",
        pace,
    )


def stream_violation_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain running counts of cleaning rule violations per source file in ``live_violations``."""
    raw_df = TableFolder(spark, data_dir).raw_trip_stream(
        [CURRENT_LAYOUT], pace.max_files_per_batch
    )
    return _upsert_streaming_totals(
        violation_totals(raw_df, settings),
        ["source_file"],
        "row_count",
        out_dir,
        "live_violations",
        pace,
    )


def zone_hour_totals(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Count clean trips and sum their fares by pickup zone and hour, with the month as ``period``."""
    return (
        filter_clean(raw_df, settings)
        .groupBy("pulocationid", hour_number(PICKUP).alias("hour_no"))
        .agg(expr("count(*) AS trips"), expr("sum(fare_amount) AS fare_total"))
        .select("pulocationid", hour_start().alias("hr"), "trips", "fare_total")
        .withColumn("period", year_month("year(hr)", "month(hr)"))
    )


def violation_totals(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Count each file's total rows, violations per rule and valid rows, with the file's year as ``period``."""
    return (
        raw_df.groupBy("source_file")
        .agg(*outcome_counts(settings))
        .selectExpr(
            "source_file", "total AS row_count", *cleaning_rules(settings), "kept"
        )
        .withColumn("period", coalesce(year(file_month("source_file")), lit(0)))
    )


def _upsert_streaming_totals(
    totals_df: DataFrame,
    key_cols: Sequence[str],
    count_col: str,
    out_dir: str | None,
    name: str,
    pace: Pace,
) -> DataFrame:
    """Upsert each micro-batch's updated totals into a table partitioned by ``period``.

    For each key, the row with the higher ``count_col`` is the more recent and takes precedence.
    """
    base_dir = storage.output_folder(totals_df.sparkSession, out_dir)
    path = f"{base_dir}/{name}"

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(batch_df, path, key_cols, precedence=[count_col], partition="period")
        log.info("%s is up to date with batch %d", path, batch_id)

    run_stream(
        totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        base_dir,
        name,
        pace,
    )
    return storage.read_or_empty(
        totals_df.sparkSession, path, totals_df.schema.toNullable().toDDL()
    ).drop("period")
