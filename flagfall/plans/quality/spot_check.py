"""Independent sanity checks on the stored processed table against known reference values."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.frames import literal_table
from flagfall.functions.numeric import percent
from flagfall.operators.grids import expand_by_months
from flagfall.plans.etl.processed import get_or_build_processed
from flagfall.schemas import MONTH_COLUMNS, PROCESSED_TYPES, to_ddl
from flagfall.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

SMALL_PARTITION_ROWS = 1_000_000

# Reference zones known to be inside or outside the toll area.
KNOWN_INSIDE = (
    "Battery Park City",
    "World Trade Center",
    "SoHo",
    "Greenwich Village South",
    "Times Sq/Theatre District",
    "Midtown Center",
)
KNOWN_OUTSIDE = (
    "Battery Park",
    "Central Park",
    "Upper East Side North",
    "Yorkville East",
    "JFK Airport",
    "LaGuardia Airport",
    "Astoria",
)


def spot_check_processed(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Verify the processed table's row count, partitions and known zones.

    The table is built first unless ``settings.trips_path`` is set.
    """
    return run_spot_check(
        get_or_build_processed(Dataset(spark, data_dir, settings), out_dir)
    )


def run_spot_check(dataset: Dataset) -> DataFrame:
    """Return a one-row pass/fail summary of the dataset's stored table. Small partitions only set a warning flag."""
    stored = dataset.spark.read.schema(to_ddl(PROCESSED_TYPES)).parquet(
        dataset.settings.trips_path
    )
    raw_row_count, monthly_zone_counts = storage.run_concurrently(
        dataset.spark,
        lambda: dataset.raw_trips.count(),
        lambda: storage.materialize(
            stored.groupBy(
                *MONTH_COLUMNS, "pickup_zone_name", "pickup_is_crz_zone"
            ).count()
        ),
    )
    known_zones = compare_known_zones(monthly_zone_counts).collect()
    for zone in known_zones:
        level = logging.INFO if zone.ok else logging.ERROR
        log.log(
            level,
            "%s in the toll area: expected %s, found %s",
            zone.pickup_zone_name,
            zone.expected,
            zone.actual,
        )

    partitions = monthly_zone_counts.groupBy(*MONTH_COLUMNS).agg(
        expr("sum(count) AS row_count")
    )
    metrics = partitions.selectExpr(
        f"{raw_row_count}L AS raw_rows",
        "coalesce(sum(row_count), 0) AS processed_rows",
        "count(*) AS partition_count",
        f"{dataset.settings.months}L AS expected_partitions",
        f"count_if(row_count < {SMALL_PARTITION_ROWS}) > 0 AS small_partition_warning",
        f"{sum(zone.ok for zone in known_zones)}L AS known_zones_ok",
    )
    return metrics.select(
        "raw_rows",
        "processed_rows",
        expr("raw_rows - processed_rows AS dropped_rows"),
        F.round(percent("raw_rows - processed_rows", "raw_rows"), 2).alias(
            "dropped_percent"
        ),
        "partition_count",
        "expected_partitions",
        "small_partition_warning",
        "known_zones_ok",
        expr(
            "raw_rows > 0 AND processed_rows > 0 AND partition_count = expected_partitions"
            f" AND known_zones_ok = {len(known_zones)} AS passed"
        ),
    )


def known_zone_check(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the toll-area flag on trips from the 13 reference zones with its expected value."""
    dataset = Dataset(spark, data_dir, settings)
    if settings.trips_path is not None:
        return compare_known_zones(dataset.processed_trips)
    return compare_known_zones(dataset.with_toll_flag(dataset.named_volumes()))


def compare_known_zones(trips: DataFrame) -> DataFrame:
    """Return the expected and actual toll-area flag for each reference zone.

    ``actual`` is null if the zone has no trips, or if its trips have conflicting or null flags.
    """
    expected_flags = [
        (name, name in KNOWN_INSIDE) for name in KNOWN_INSIDE + KNOWN_OUTSIDE
    ]
    flag = "pickup_is_crz_zone"
    actual_flags = trips.groupBy("pickup_zone_name").agg(
        expr(
            f"IF(count({flag}) = count(*) AND min({flag}) = max({flag}), min({flag}), NULL) AS actual"
        )
    )
    return (
        literal_table(
            trips.sparkSession,
            expected_flags,
            "pickup_zone_name string, expected boolean",
        )
        .join(actual_flags, "pickup_zone_name", "left")
        .selectExpr("*", "actual <=> expected AS ok")
    )


def partition_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the trips in each month of the study window and flag missing or suspiciously small partitions."""
    monthly_volumes = Dataset(spark, data_dir, settings).volumes(*MONTH_COLUMNS)
    partition_sizes = monthly_volumes.selectExpr(
        "map_from_entries(collect_list(struct(make_date(pickup_year, pickup_month, 1), trips))) AS trips_by_month",
        "count(*) AS partition_count",
    )
    return (
        expand_by_months(partition_sizes, settings)
        .selectExpr("*", "coalesce(trips_by_month[month_start], 0) AS row_count")
        .selectExpr(
            *MONTH_COLUMNS,
            "row_count",
            "row_count = 0 AS is_missing",
            f"row_count < {SMALL_PARTITION_ROWS} AS is_small",
            "partition_count",
        )
    )
