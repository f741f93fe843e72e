"""Zone attributes derived from geometry: area, overlap with the toll area and adjacency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from flagfall.functions.geometry import Plane, ring_segments
from flagfall.operators.overlay import covered_areas, union_areas

MAJORITY_THRESHOLD = 0.5

_STRIP_METRES = 4_000
_MIN_OVERLAP = 1e-9


def zone_areas(rings: DataFrame, plane: Plane) -> DataFrame:
    """Return one row per ``locationid`` with the ``area`` of the union of its polygons, in square map units."""
    return union_areas(rings, "locationid", _STRIP_METRES / plane.metres_per_unit)


def toll_area_flags(rings: DataFrame, boundary: DataFrame, plane: Plane) -> DataFrame:
    """Return one row per zone with the fraction of its area inside ``boundary`` and a flag for majority overlap.

    The fraction is rounded to 12 decimal places so that floating-point error cannot push an exact half over the
    threshold. A sliver along a shared border counts as no overlap.
    """
    areas = covered_areas(
        rings, "locationid", boundary, _STRIP_METRES / plane.metres_per_unit
    )
    overlap_fraction = "try_divide(covered_area, area)"
    return areas.selectExpr(
        "locationid AS pulocationid",
        f"IF({overlap_fraction} < {_MIN_OVERLAP}, 0, round({overlap_fraction}, 12)) AS crz_overlap_fraction",
    ).selectExpr(
        "*", f"(crz_overlap_fraction > {MAJORITY_THRESHOLD}) IS TRUE AS is_crz_zone"
    )


def edge_zones(flags: DataFrame) -> DataFrame:
    """Return the zones that overlap the toll area without exceeding the majority threshold."""
    return flags.filter(
        f"crz_overlap_fraction > 0 AND crz_overlap_fraction <= {MAJORITY_THRESHOLD}"
    )


def adjacency(rings: DataFrame) -> DataFrame:
    """Return one row per ordered pair of zones that share border segments, with their total ``shared_length``.

    Deduplicated segments are self-joined on their endpoints, so only adjacent zones are ever paired.
    """
    segments = (
        rings.select("locationid", inline(ring_segments("points")))
        .filter("a != b")
        .selectExpr("locationid", "least(a, b) AS a", "greatest(a, b) AS b")
        .selectExpr("locationid", "a.x AS x0", "a.y AS y0", "b.x AS x1", "b.y AS y1")
        .distinct()
    )
    return (
        segments.join(
            segments.withColumnRenamed("locationid", "neighbor_id"),
            ["x0", "y0", "x1", "y1"],
        )
        .filter("locationid != neighbor_id")
        .groupBy("locationid", "neighbor_id")
        .agg(expr("sum(hypot(x1 - x0, y1 - y0)) AS shared_length"))
    )
