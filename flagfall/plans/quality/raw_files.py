"""Data quality checks on the raw monthly files as published, including files that predate the study window."""

import logging
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from flagfall.frames import literal_table
from flagfall.operators.expectations import Check, check_files, describe_failure
from flagfall.plans.quality.suites import schema_checks, validity_checks
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources.inputs import Inputs, open_inputs
from flagfall.sources.listing import trip_files
from flagfall.storage import materialize

log = logging.getLogger(__name__)


def raw_schema_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the column names, casing and types of every raw file to detect schema drift."""
    report = _run_file_checks(open_inputs(spark, data_dir), schema_checks())
    return report.select("file_name", "check_name", "column_name", "success")


def raw_validity_suite(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows in each raw file with an invalid zone, fare, distance or pickup/dropoff order."""
    return _run_file_checks(
        open_inputs(spark, data_dir), validity_checks(settings)
    ).drop("check_no")


def validate_raw_months(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    file_name: str | None = None,
) -> DataFrame:
    """Run both raw suites on ``file_name`` or on all files, log failed checks and report pass/fail per file."""
    schema_suite = schema_checks()
    report = materialize(
        _run_file_checks(
            open_inputs(spark, data_dir),
            schema_suite + validity_checks(settings),
            file_name,
        )
    )
    for failure in sorted(report.filter("NOT success").collect()):
        log.warning("%s fails %s", failure.file_name, describe_failure(failure))
    suite = expr(
        f"IF(check_no < {len(schema_suite)}, 'raw_trip_schema', 'raw_trip_validity') AS suite"
    )
    return (
        report.groupBy("file_name", suite)
        .agg(expr("count(*) AS checks"), expr("count_if(success) AS checks_passed"))
        .selectExpr("*", "checks_passed = checks AS success")
        .selectExpr(
            "*", "bool_and(success) OVER (PARTITION BY file_name) AS file_success"
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns added, removed, renamed or retyped between consecutive monthly files."""
    return schema_changes(trip_files(open_inputs(spark, data_dir).listing()))


def schema_changes(files: DataFrame) -> DataFrame:
    """Diff each file's footer schema against the previous file's, matching column names case-insensitively.

    Each footer is used twice: as the new schema of its own file and as the old schema of the next. Grouping then pairs
    the old and new versions of each column. If a footer has duplicate column names, the first entry is used.
    """
    file_names = sorted(row.file_name for row in files.select("file_name").collect())
    mapping = [
        (name, curr, name == curr)
        for prev, curr in pairwise(file_names)
        for name in (prev, curr)
    ]
    schema_versions = files.withColumnRenamed("file_name", "footer_of").join(
        literal_table(
            files.sparkSession,
            mapping,
            "footer_of string, file_name string, is_new boolean",
        ),
        "footer_of",
    )
    column_pairs = (
        schema_versions.selectExpr(
            "file_name", "is_new", "posexplode(footer) AS (position, entry)"
        )
        .filter("entry.column_name IS NOT NULL AND entry.column_type IS NOT NULL")
        .groupBy("file_name", expr("lower(entry.column_name) AS column_name"))
        .agg(
            expr("min_by(entry, position) FILTER (WHERE NOT is_new) AS old"),
            expr("min_by(entry, position) FILTER (WHERE is_new) AS new"),
        )
    )
    candidate_changes = column_pairs.selectExpr(
        "file_name",
        "column_name",
        """stack(4,
            old IS NULL,                        'added',   old.column_type, new.column_type,
            new IS NULL,                        'removed', old.column_type, new.column_type,
            old.column_name != new.column_name, 'renamed', old.column_name, new.column_name,
            old.column_type != new.column_type, 'retyped', old.column_type, new.column_type
        ) AS (applies, change_kind, old_value, new_value)""",
    )
    return candidate_changes.filter("applies").drop("applies")


def _run_file_checks(
    inputs: Inputs, checks: Sequence[Check], file_name: str | None = None
) -> DataFrame:
    files, (trips, unreadable_files) = (
        trip_files(inputs.listing()),
        inputs.readable_trips(),
    )
    if file_name is not None:
        files = files.filter(col("file_name") == file_name)
        trips = trips.filter(col("source_file") == file_name)
        if files.isEmpty():
            raise FileNotFoundError(f"There is no trip file named {file_name}")
    return check_files(files, trips, checks, unreadable_files)
