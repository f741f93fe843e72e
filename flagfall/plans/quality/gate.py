"""Blocking data quality gate for the processed table."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.dataset import Dataset
from flagfall.frames import literal_table
from flagfall.operators.enrichment import with_calendar
from flagfall.operators.expectations import Check, check_table, describe_failure
from flagfall.plans.etl.processed import get_or_build_processed
from flagfall.plans.quality.suites import gate_checks, repair_checks
from flagfall.schemas import LINEAGE_TYPES, MONTH_COLUMNS, PROCESSED_TYPES
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.footers import footer_of
from flagfall.storage import materialize

log = logging.getLogger(__name__)


def validate_processed_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    lineage: bool = False,
) -> DataFrame:
    """Run the 20 required checks on the processed table, building it first unless ``settings.trips_path`` is set.

    Set ``lineage`` to allow the four lineage columns of the incremental table.
    """
    return run_quality_gate(
        get_or_build_processed(Dataset(spark, data_dir, settings), out_dir), lineage
    )


def gate_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    checks: Sequence[Check] | None = None,
) -> DataFrame:
    """Run checks on the raw trips. Defaults to the gate checks that show what cleaning and imputation must fix."""
    trips = with_calendar(Dataset(spark, data_dir, settings).raw_trips, settings)
    return check_table(trips, repair_checks(settings) if checks is None else checks)


def run_quality_gate(dataset: Dataset, lineage: bool = False) -> DataFrame:
    """Validate the dataset's stored table in a single scan, log the outcome and return the report."""
    table = (
        _read_with_stored_schema(dataset).drop(*LINEAGE_TYPES)
        if lineage
        else _read_with_stored_schema(dataset)
    )
    report = materialize(check_table(table, gate_checks(dataset.settings)))
    results = report.collect()
    failures = [result for result in results if not result.success]
    for failure in failures:
        log.error("The gate fails %s", describe_failure(failure))
    status = "failed" if failures else "passed"
    log.info(
        "Gate %s: %d of %d checks hold",
        status,
        len(results) - len(failures),
        len(results),
    )
    return report


def all_passed(report: DataFrame) -> bool:
    """Return whether ``success`` is true for every row of the report."""
    return report.filter("NOT success").isEmpty()


def _read_with_stored_schema(dataset: Dataset) -> DataFrame:
    """Read the table, keeping extra columns found in any file and dropping required columns missing from any file.

    An explicit or merged schema alone would read a missing column as null, which most checks skip.
    """
    try:
        stored = dataset.spark.read.parquet(
            dataset.settings.trips_path, mergeSchema=True
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # An empty partitioned table has no files to infer a schema from.
        return dataset.processed_trips
    files = literal_table(
        dataset.spark, [(uri,) for uri in stored.inputFiles()], "uri string"
    )
    file_schemas = (
        files.select(footer_of(col("uri"))["column_name"]).distinct().collect()
    )
    required_columns = PROCESSED_TYPES.keys() - set(MONTH_COLUMNS)
    missing_columns = {
        name
        for (columns,) in file_schemas
        for name in required_columns - set(columns or ())
    }
    return stored.drop(*missing_columns)
