"""Streaming job that builds the processed trips table."""

from pyspark.sql import DataFrame, SparkSession

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.schemas import MONTH_COLUMNS, PARQUET_OPTIONS, PROCESSED_TYPES, to_ddl
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.inputs import LAYOUTS, TableFolder
from flagfall.streaming.runner import DEFAULT_STREAM_OPTIONS, Pace, run_stream


def stream_processed_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Clean and enrich trips as their files arrive, and append them to ``streamed_trips`` exactly once.

    The job is stateless and needs no watermark, so a late trip is written to the partition for its pickup month. The
    file sink records each batch's committed files in its metadata log, which Spark uses when reading the table.
    """
    base_dir = storage.output_folder(spark, out_dir)
    name = "streamed_trips"
    raw_df = TableFolder(spark, data_dir).raw_trip_stream(
        list(LAYOUTS), pace.max_files_per_batch
    )
    trips_df = (
        Dataset(spark, data_dir, settings)
        .materialize_zone_flags()
        .process_for_writing(raw_df)
    )
    writer = (
        trips_df.writeStream.format("parquet")
        .partitionBy(*MONTH_COLUMNS)
        .options(path=f"{base_dir}/{name}", **PARQUET_OPTIONS)
    )
    run_stream(writer, base_dir, name, pace)
    return storage.read_or_empty(spark, f"{base_dir}/{name}", to_ddl(PROCESSED_TYPES))
