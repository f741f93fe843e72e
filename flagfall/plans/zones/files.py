"""Jobs that read the zone map and toll area files into flat tables."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.dataset import Dataset
from flagfall.sources.geojson import feature_rings
from flagfall.sources.inputs import open_inputs
from flagfall.sources.shapefile import shapefile_rings
from flagfall.sources.zone_csv import parse_lookup_records, flag_duplicate_ids

_POINT_KEY = ("feature_id", "polygon_no", "ring_no", "point_no")


def read_zone_lookup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup CSV files by header and flag duplicate IDs that would fan out a join to trips."""
    return flag_duplicate_ids(
        parse_lookup_records(open_inputs(spark, data_dir).zone_files())
    )


def read_zone_shapefile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zone shapefiles into one row per point, with its zone ID and coordinate reference system name."""
    points = _explode_points(shapefile_rings(open_inputs(spark, data_dir).zone_files()))
    return points.select(
        "file_stem",
        "record_no",
        "ring_no",
        "point_no",
        "locationid",
        "is_hole",
        "x",
        "y",
        "crs_name",
    )


def read_boundary_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toll area's polygon vertices as longitude and latitude."""
    points = _explode_points(
        feature_rings(open_inputs(spark, data_dir).boundary_features())
    )
    return points.selectExpr(*_POINT_KEY, "x AS longitude", "y AS latitude")


def reproject_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toll area's polygon vertices reprojected to the zone map's coordinate reference system."""
    return _explode_points(Dataset(spark, data_dir).boundary_rings).selectExpr(
        *_POINT_KEY, "x", "y"
    )


def _explode_points(rings: DataFrame) -> DataFrame:
    exploded = rings.selectExpr("*", "posexplode(points) AS (point_index, point)")
    return exploded.selectExpr("*", "point_index + 1 AS point_no", "point.*")
