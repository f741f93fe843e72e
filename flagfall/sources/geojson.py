"""GeoJSON polygon reader."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.json_text import parse_json_object


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a FeatureCollection into one row per feature, with a 1-based ``feature_id`` and raw ``geometry_json``."""
    collection = spark.read.json(
        path,
        "features array<struct<geometry: string>>",
        multiLine=True,
        mode="FAILFAST",
    )
    return collection.selectExpr(
        "posexplode(features.geometry) AS (position, geometry_json)"
    ).selectExpr("position + 1L AS feature_id", "geometry_json")


def feature_rings(features: DataFrame) -> DataFrame:
    """Explode Polygon and MultiPolygon features to one row per ring, with longitude as ``x`` and latitude as ``y``.

    Other geometry types and null or malformed geometries are dropped. The two types nest their coordinates to
    different depths, so coordinates are read as strings and parsed once the type is known.
    """
    polygons_expr = """
        from_json(
            CASE geometry.type
                WHEN 'Polygon' THEN concat('[', geometry.coordinates, ']')
                WHEN 'MultiPolygon' THEN geometry.coordinates
            END,
            'array<array<array<array<double>>>>')
    """
    has_finite_coords = "forall(flatten(flatten(polygons)), p -> abs(get(p, 0) + get(p, 1)) < double('Infinity'))"
    return (
        features.withColumn(
            "geometry",
            parse_json_object("geometry_json", "type: string, coordinates: string"),
        )
        .selectExpr("feature_id", f"{polygons_expr} AS polygons")
        .selectExpr(
            "feature_id",
            f"posexplode(IF({has_finite_coords}, polygons, NULL)) AS (polygon_index, polygon)",
        )
        .selectExpr("*", "xxhash64(polygon) AS polygon_id")
        .selectExpr(
            "feature_id",
            "polygon_index",
            "polygon_id",
            "posexplode(polygon) AS (ring_index, ring)",
        )
        .selectExpr(
            "feature_id",
            "polygon_id",
            "polygon_index + 1 AS polygon_no",
            "ring_index + 1 AS ring_no",
            "ring_index > 0 AS is_hole",
            "transform(ring, position -> named_struct('x', get(position, 0), 'y', get(position, 1))) AS points",
        )
    )
