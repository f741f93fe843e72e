import json
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.functions.geometry import LambertConformalConic
from flagfall.operators.overlay import strip_areas
from flagfall.plans.exploration.toll import displacement_by_ring
from flagfall.plans.zones.geometry import (
    boundary_zones,
    crz_zone_flags,
    zone_adjacency,
    zone_area,
)
from tests import town
from tests.compare import rows
from tests.town import ZONE_RINGS, box, trip


def signed_area(corners: list) -> Fraction:
    return (
        sum(
            (
                Fraction(ax * by - bx * ay)
                for (ax, ay), (bx, by) in pairwise(corners + corners[:1])
            ),
            Fraction(),
        )
        / 2
    )


def clip(corners: list, clip_polygon: list) -> list:
    """Intersect two convex polygons using Sutherland-Hodgman clipping in exact arithmetic."""
    clip_polygon = clip_polygon if signed_area(clip_polygon) > 0 else clip_polygon[::-1]
    for (ax, ay), (bx, by) in pairwise(clip_polygon + clip_polygon[:1]):
        corners_with_side = [
            (x, y, Fraction((bx - ax) * (y - ay) - (by - ay) * (x - ax)))
            for x, y in corners
        ]
        corners = []
        for (px, py, p), (qx, qy, q) in pairwise(
            corners_with_side + corners_with_side[:1]
        ):
            if p >= 0:
                corners.append((px, py))
            if p * q < 0:
                corners.append(
                    (px + (qx - px) * p / (p - q), py + (qy - py) * p / (p - q))
                )
    return corners


def union_area(triangles: list, window: list) -> Fraction:
    """Compute the area of the triangles' union within the window using inclusion-exclusion."""
    total = Fraction()
    for size in range(1, len(triangles) + 1):
        for subset in combinations(triangles, size):
            intersection = window
            for triangle in subset:
                intersection = clip(intersection, triangle)
            total -= (-1) ** size * abs(signed_area(intersection))
    return total


# A coarse grid makes shared vertices, vertical edges and overlapping edges common.
TRIANGLES = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=3, max_size=3
).filter(signed_area)


@settings(max_examples=300, deadline=None, database=None)
@given(
    shape=st.lists(TRIANGLES, min_size=1, max_size=3),
    cover=st.lists(TRIANGLES, max_size=3),
    west=st.integers(0, 3),
    east=st.integers(4, 6),
)
def test_sweep_line_areas_match_exact_clipping(shape, cover, west, east):
    rings = [
        dict(
            zip("xy", np.array(corners + corners[:1], float).T + 1e6),
            polygon_id=polygon_id,
            is_hole=False,
        )
        | {"is_cover": polygon_id >= len(shape)}
        for polygon_id, corners in enumerate(shape + cover)
    ]
    window = box(west, 0, east, 6)[:-1]
    area = union_area(shape, window)
    overlap_area = area + union_area(cover, window) - union_area(shape + cover, window)
    assert strip_areas(rings, west + 1e6, east + 1e6) == pytest.approx(
        (float(area), float(overlap_area)), abs=1e-7
    )


def test_zone_area_excludes_holes_and_counts_overlaps_once(spark, tmp_path):
    polygon_with_hole = [box(0, 0, 4, 4), box(1, 1, 3, 3)]
    wide_ring = box(-50_000, 0, 50_000, 2)
    records = [
        (1, [polygon_with_hole]),
        (2, [polygon_with_hole, [box(1.5, 1.5, 2.5, 2.5)]]),
        (3, [[box(0, 0, 2, 2)]]),
        (3, [[box(0, 0, 2, 2)[::-1]]]),
        (3, [[box(1, 1, 3, 3)]]),
        (4, [[box(0, 0, 4, 4), box(1, 1, 3, 3), box(2, 2, 5, 3)]]),
        (5, [[wide_ring], [wide_ring]]),
        (6, None),
        (7, [[], [[]], None]),
        (8, [[[(0, 0), (0, 5), (0, 0)]]]),
    ]
    data_dir = town.build_input_folder(
        tmp_path,
        zone_shapes=[(record_id, *record) for record_id, record in enumerate(records)],
    )
    expected = [
        (1, 1, 12),
        (2, 1, 13),
        (3, 3, 7),
        (4, 1, 11),
        (5, 1, 200_000),
        (6, 1, 0),
        (7, 1, 0),
        (8, 1, 0),
    ]
    assert rows(zone_area(spark, data_dir)) == [pytest.approx(row) for row in expected]


def test_half_overlap_is_boundary_zone_and_touching_zone_has_zero_overlap(
    spark, tmp_path
):
    shapes = {
        1: ZONE_RINGS[1],
        2: ZONE_RINGS[2][::-1],
        3: box(984_250, 202_000, 985_000, 203_000),
    }
    data_dir = town.build_input_folder(
        tmp_path,
        zone_shapes=[
            *((zone, zone, [[ring]]) for zone, ring in shapes.items()),
            (4, 4, None),
        ],
        crz_boundary=[
            (1, json.dumps(town.TOLL_AREA)),
            (2, json.dumps(town.TOLL_AREA)),
            (3, None),
        ],
    )
    assert rows(crz_zone_flags(spark, data_dir)) == [
        (1, 1.0, True),
        (2, 0.5, False),
        (3, 0.0, False),
        (4, None, False),
    ]
    assert rows(boundary_zones(spark, data_dir)) == [
        (2, 0.5, "Manhattan", "Central Park")
    ]


def test_adjacency_requires_shared_segment_not_just_point(spark, tmp_path):
    enclave = box(1, 1, 2, 2)
    records = [(1, [box(0, 0, 3, 3), enclave]), (2, [enclave]), (2, [enclave])]
    records += [(3, [box(3, 0, 5, 3)]), (4, [box(5, 3, 6, 4)])]
    shapes = [
        (record_id, zone, [rings]) for record_id, (zone, rings) in enumerate(records)
    ]
    adjacency = zone_adjacency(
        spark, town.build_input_folder(tmp_path, zone_shapes=shapes)
    )
    assert rows(adjacency) == [(1, 2, 4.0), (1, 3, 3.0), (2, 1, 4.0), (3, 1, 3.0)]


def test_displacement_rings_use_hop_distance_from_toll_area(spark, tmp_path):
    trips = [
        trip("2024-01-01 08:00", pulocationid=4),
        trip(pulocationid=4),
        trip(pulocationid=5),
        trip(pulocationid=9),
    ]
    assert rows(
        displacement_by_ring(spark, town.build_input_folder(tmp_path, trips))
    ) == [
        (-1, 1, 0, 1, None),
        *((ring, 1, 0, 0, None) for ring in range(3)),
        (3, 1, 1, 1, pytest.approx(100 * 735 / 512)),
    ]


def test_lambert_projection_matches_reference_manual_example(spark):
    clarke_1866 = LambertConformalConic(6378206.4, 294.978698, 33, 45, 23, -96)
    ring = spark.sql("SELECT array(named_struct('x', -75D, 'y', 35D)) AS points")
    (point,) = ring.select(clarke_1866.project("points")).first()[0]
    assert tuple(point) == pytest.approx((1894410.9, 1564649.5), abs=0.1)
