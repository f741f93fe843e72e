"""Zone areas, toll-area overlap and adjacency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall.dataset import Dataset
from flagfall.operators.zones import edge_zones, zone_areas
from flagfall.sources.inputs import open_inputs


def zone_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's area, excluding holes and counting overlaps between its records only once."""
    inputs = open_inputs(spark, data_dir)
    rings = inputs.zone_rings()
    record_counts = rings.groupBy("locationid").agg(
        expr("count(DISTINCT record_id) AS record_count")
    )
    return record_counts.join(
        zone_areas(rings, inputs.plane()), "locationid"
    ).withColumnRenamed("area", "area_sq_ft")


def crz_zone_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's overlap with the toll area and flag the zones that are mostly inside."""
    return Dataset(spark, data_dir).zone_flags


def boundary_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones that overlap the toll area but are not mostly inside it."""
    dataset = Dataset(spark, data_dir)
    zone_names = dataset.zone_lookup.withColumnRenamed("locationid", "pulocationid")
    return (
        edge_zones(dataset.zone_flags)
        .drop("is_crz_zone")
        .join(zone_names, "pulocationid", "left")
    )


def zone_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacent zone pairs and their shared border length. Zones that touch only at a point are not adjacent."""
    return Dataset(spark, data_dir).adjacency.withColumnRenamed(
        "shared_length", "shared_length_ft"
    )
