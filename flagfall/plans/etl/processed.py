"""Main ETL job: load, clean and enrich the raw trips, and write them as one table partitioned by pickup month."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.observations import observed as _observed
from flagfall.operators.cleaning import log_outcomes, outcome_counts
from flagfall.schemas import MONTH_COLUMNS
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.listing import select_study_files

log = logging.getLogger(__name__)

_PREVIEW_SQL = """
    SELECT pulocationid, pickup_borough, pickup_zone_name, pickup_is_crz_zone,
           pickup_hour, pickup_weekday, pickup_is_weekend, post_congestion_pricing,
           (SELECT count(*) FROM trips) AS row_count
    FROM trips
    LIMIT 10
"""


def enrich_trips(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill defaults and add the calendar, UTC, toll-period, zone-name and toll-area columns to the clean trips."""
    data = Dataset(spark, data_dir, settings)
    if log.isEnabledFor(logging.INFO):
        unmatched_counts = (
            data.materialize_zone_flags()
            .with_toll_flag(data.named_volumes())
            .selectExpr(
                "coalesce(sum(trips) FILTER (WHERE pickup_borough IS NULL), 0)",
                "coalesce(sum(trips) FILTER (WHERE pickup_is_crz_zone IS NULL), 0)",
            )
        )
        log.info(
            "%d trips get no borough, and %d no toll-area flag",
            *unmatched_counts.first(),
        )
    return data.processed_trips


def build_processed_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the ``trips`` table from all study files and return a DataFrame that reads the written table.

    The window ends with the latest file regardless of ``settings.end``, so a new month needs no settings change.
    The zone flags applied to the trips are saved alongside them as ``zone_flags``.
    """
    return write_processed(
        Dataset(spark, data_dir, settings), storage.output_folder(spark, out_dir)
    ).processed_trips


def write_processed(data: Dataset, folder: str) -> Dataset:
    """Overwrite ``trips`` and ``zone_flags`` in ``folder`` and return a dataset that reads them over the files' window.

    Cleaning metrics are collected during the write, so the raw trips are scanned once. Tasks retried after executor
    loss double-count their rows, so the metrics are recomputed if they do not match the written row count.
    """
    trips_path = f"{folder}/trips"
    flags_path = f"{folder}/zone_flags"
    files = select_study_files(data.inputs.listing(), data.settings)
    storage.replace_table(
        data.with_settings(replace(data.settings, zone_flags_path=None)).zone_flags,
        flags_path,
    )
    output_data = data.with_settings(
        replace(files.settings, trips_path=trips_path, zone_flags_path=flags_path)
    )
    raw_trips = data.inputs.raw_trips(files.names)
    count_exprs = outcome_counts(files.settings)
    observation = Observation()
    table = storage.replace_table(
        output_data.process_for_writing(raw_trips.observe(observation, *count_exprs)),
        trips_path,
        MONTH_COLUMNS,
    )
    row_count = table.count()
    metrics = _observed(observation) if row_count else {}
    log_outcomes(
        metrics
        if metrics.get("kept") == row_count
        else raw_trips.agg(*count_exprs).first().asDict()
    )
    log.info("%s holds %d trips from %d files", trips_path, row_count, len(files.names))
    return output_data


def get_or_build_processed(data: Dataset, out_dir: str | None) -> Dataset:
    """Return a dataset that reads the processed table at ``settings.trips_path``, or build the table if it is unset."""
    if data.settings.trips_path is None:
        return write_processed(data, storage.output_folder(data.spark, out_dir))
    return data.with_settings(
        select_study_files(data.inputs.listing(), data.settings).settings
    )


def trips_sql_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    sql: str = _PREVIEW_SQL,
) -> DataFrame:
    """Register the processed trips as the temp view ``trips`` and run ``sql``, which defaults to a preview query."""
    data = Dataset(spark, data_dir, settings)
    if settings.trips_path is None:
        data.materialize_zone_flags()
    data.processed_trips.createOrReplaceTempView("trips")
    return spark.sql(sql)
