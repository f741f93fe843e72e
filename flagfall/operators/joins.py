"""Helpers for joining large tables to small ones with a known maximum row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from flagfall.settings import Settings

BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_within_limit(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if the guaranteed bound ``max_rows`` is within the limit; otherwise Spark plans the join."""
    return broadcast(rows) if max_rows <= BROADCAST_ROW_LIMIT else rows


def spread(rows: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Repartition a small table by ``key`` before expensive per-row work, which would otherwise run in few tasks."""
    return rows.repartition(
        min(max_keys, 2 * rows.sparkSession.sparkContext.defaultParallelism), key
    )


def join_zones(
    rows: DataFrame, zones: DataFrame, settings: Settings, on: str = "pulocationid"
) -> DataFrame:
    """Left-join a table with one row per zone ID, filtered to valid IDs to bound the broadcast size."""
    valid_zones = zones.filter(f"{on} BETWEEN 1 AND {settings.last_zone}")
    return rows.join(
        broadcast_if_within_limit(valid_zones, settings.last_zone), on, "left"
    )
