"""Streaming ingestion of the published monthly files, which cannot all be read with a single stream schema.

The stream therefore contains only the paths of new files, and each micro-batch reads its files with their own schemas.
Spark checkpoints a batch's file list before running it, and all three writes are idempotent per batch id, so a replay
after a failure neither loses nor duplicates data.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, make_date

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.frames import union_all
from flagfall.functions.clock import year_month
from flagfall.operators.grids import study_months
from flagfall.schemas import MONTH_COLUMNS, PROCESSED_TYPES, to_ddl
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.inputs import DownloadFolder
from flagfall.sources.listing import file_month
from flagfall.sources.monthly_files import extract_trip_file_name
from flagfall.sources.upsert import accumulate
from flagfall.streaming.runner import DEFAULT_STREAM_OPTIONS, Pace, run_stream
from flagfall.streaming.totals import violation_totals, zone_hour_totals

log = logging.getLogger(__name__)


def stream_monthly_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    zones_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update processed trips, zone-hour demand and rule violation counts as files arrive; return a monthly summary.

    Writes the ``trips``, ``demand`` and ``violations`` tables under ``followed``. Non-trip files and files before the
    study window are skipped. Set ``zones_dir`` if the zone inputs are not in ``data_dir``. Each file is read only
    once; use ``sync_monthly_folder`` for files that get overwritten.
    """
    downloads = DownloadFolder(spark, data_dir)
    folder = storage.output_folder(spark, out_dir)
    dataset = Dataset(spark, zones_dir or data_dir, settings).materialize_zone_flags()
    tables_dir = f"{folder}/followed"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (paths := [row.path for row in batch_df.collect()]):
            return
        raw_trips = downloads.trips_in_parts(paths)
        trips = dataset.process_for_writing(raw_trips).withColumn(
            "batch_id", lit(batch_id)
        )
        demand = zone_hour_totals(raw_trips, settings)
        violations = violation_totals(raw_trips, settings)
        storage.run_concurrently(
            spark,
            lambda: storage.replace_partitions(
                trips, f"{tables_dir}/trips", (*MONTH_COLUMNS, "batch_id")
            ),
            lambda: accumulate(
                demand,
                f"{tables_dir}/demand",
                ["pulocationid", "hr"],
                batch_id,
                "period",
            ),
            lambda: accumulate(
                violations,
                f"{tables_dir}/violations",
                ["source_file"],
                batch_id,
                "period",
            ),
        )
        log.info("Batch %d has added %d files to %s", batch_id, len(paths), tables_dir)

    files = downloads.trip_part_stream(pace.max_files_per_batch).withColumn(
        "file_name", extract_trip_file_name("path")
    )
    study_paths = files.filter(file_month() >= settings.start).select("path")
    run_stream(
        study_paths.writeStream.foreachBatch(process_batch), folder, "followed", pace
    )
    return _monthly_summary(spark, tables_dir, settings)


def _monthly_summary(
    spark: SparkSession, base_dir: str, settings: Settings
) -> DataFrame:
    counts = storage.read_or_empty(
        spark,
        f"{base_dir}/violations",
        "source_file string, row_count bigint, kept bigint",
    )
    trips = storage.read_or_empty(spark, f"{base_dir}/trips", to_ddl(PROCESSED_TYPES))
    demand = storage.read_or_empty(
        spark, f"{base_dir}/demand", "period string, fare_total double"
    )
    pickup_month_start = make_date(*MONTH_COLUMNS, lit(1))
    combined = union_all(
        counts.select(
            file_month("source_file").alias("month_start"), "row_count", "kept"
        ),
        trips.select(
            pickup_month_start.alias("month_start"),
            "pickup_month",
            "pickup_is_crz_zone",
            "airport_fee",
        ),
        demand.selectExpr("date(period) AS month_start", "fare_total"),
    )
    totals = combined.groupBy("month_start").agg(
        expr("sum(row_count) AS file_rows"),
        expr("sum(kept) AS file_kept"),
        expr("count(pickup_month) AS trips"),
        expr("count_if(pickup_is_crz_zone) AS crz_trips"),
        expr("sum(airport_fee) AS airport_fees"),
        expr("count(fare_total) AS zone_hours"),
        expr("sum(fare_total) AS fare_total"),
    )
    # Format month labels after aggregating, since formatting one per trip would cost more than reading the trips.
    return (
        study_months(spark, settings)
        .join(totals, "month_start", "left")
        .select(
            year_month(),
            *(expr(f"coalesce({name}, 0) AS {name}") for name in totals.columns[1:]),
        )
    )
