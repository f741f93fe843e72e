"""Split raw trips into clean and rejected records."""

import logging

from pyspark.sql import DataFrame, SparkSession

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.operators.cleaning import filter_rejected, log_outcomes, outcome_counts
from flagfall.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)


def clean_trips(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop trips with an invalid zone, a negative fare or distance, reversed times or a pickup outside the window."""
    data = Dataset(spark, data_dir, settings)
    if log.isEnabledFor(logging.INFO):
        log_outcomes(data.raw_trips.agg(*outcome_counts(settings)).first().asDict())
    return data.clean_trips.drop("source_file")


def quarantine_rejected_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write trips that fail validation to ``rejected_trips`` for inspection, each with the rules it violates."""
    rejected = filter_rejected(Dataset(spark, data_dir, settings).raw_trips, settings)
    # Rebalance to avoid writing one small file per scan task, since few rows are rejected.
    return storage.replace_table(
        rejected.hint("rebalance"),
        f"{storage.output_folder(spark, out_dir)}/rejected_trips",
    )
