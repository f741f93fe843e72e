"""Write-audit-publish workflow for the processed trips table.

Each run writes a candidate table and its reports to a new numbered directory under ``releases``. If the quality gate
passes, a single marker file publishes the candidate, and readers use the latest directory with that marker. Releases
are immutable, so a failed gate or interrupted run leaves the previous one intact and readers never see a partial table.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.plans.etl.processed import write_processed
from flagfall.plans.quality.gate import all_passed, run_quality_gate
from flagfall.plans.quality.spot_check import run_spot_check
from flagfall.schemas import MONTH_COLUMNS, PROCESSED_TYPES, to_ddl
from flagfall.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Release:
    """Result of a release run. ``months`` compares the candidate with the latest published table after the run."""

    folder: str
    gate_passed: bool
    spot_check_passed: bool
    months: DataFrame


def publish_gated_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run ``release_trips`` and return the monthly comparison of the candidate and published tables."""
    return release_trips(spark, data_dir, settings=settings, out_dir=out_dir).months


def release_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> Release:
    """Rebuild and validate the trips table, and publish it if the quality gate passes.

    The spot check result is saved and reported but does not block publishing.
    """
    out_dir = storage.output_folder(spark, out_dir)
    release_numbers = [
        int(name.partition("-")[0]) for name in _list_release_names(spark, out_dir)
    ]
    release_dir = f"{out_dir}/releases/{max(release_numbers, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}"

    candidate = write_processed(Dataset(spark, data_dir, settings), release_dir)
    gate_report, spot_check_report = storage.run_concurrently(
        spark,
        lambda: storage.replace_table(
            run_quality_gate(candidate), f"{release_dir}/gate_report"
        ),
        lambda: storage.replace_table(
            run_spot_check(candidate), f"{release_dir}/spot_check_report"
        ),
    )
    gate_passed = all_passed(gate_report)
    if gate_passed:
        storage.mark(spark, f"{release_dir}/{_PUBLISHED_MARKER}")
        log.info("Published %s", release_dir)
    else:
        log.error("%s failed the gate and is not published", release_dir)

    published_counts = (
        read_published(spark, out_dir)
        .groupBy(*MONTH_COLUMNS)
        .agg(expr("count(*) AS published_rows"))
    )
    candidate_totals = candidate.processed_trips.groupBy(*MONTH_COLUMNS).agg(
        expr("count(*) AS candidate_rows"),
        expr("round(sum(total_amount), 2) AS revenue"),
        lit(gate_passed).alias("gate_passed"),
    )
    comparison = candidate_totals.join(
        published_counts, list(MONTH_COLUMNS), "left"
    ).fillna({"published_rows": 0})
    return Release(
        release_dir, gate_passed, spot_check_report.first().passed, comparison
    )


def published_path(spark: SparkSession, out_dir: str) -> str | None:
    """Return the path of the latest published trips table, or ``None`` if nothing has been published."""
    for name in reversed(_list_release_names(spark, out_dir)):
        if storage.exists(spark, f"{out_dir}/releases/{name}/{_PUBLISHED_MARKER}"):
            return f"{out_dir}/releases/{name}/trips"
    return None


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest published trips table, or return an empty DataFrame if nothing has been published."""
    return storage.read_or_empty(
        spark, published_path(spark, out_dir), to_ddl(PROCESSED_TYPES)
    )


def _list_release_names(spark: SparkSession, out_dir: str) -> list[str]:
    return storage.list_names(spark, f"{out_dir}/releases", "[0-9]*-*")
