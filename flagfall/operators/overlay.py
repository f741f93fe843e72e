"""Exact areas of polygon unions and intersections.

Input shapes have one row per ring: ``polygon_id``, ``is_hole`` and ``points``. A point is inside a polygon if it lies
in more of its exterior rings than holes, and a shape is the union of its polygons.

The plane is partitioned into vertical strips, and Spark collects the distinct rings of each shape per strip. Cover
rings are joined on square grid cells, so each (shape, strip) group gets only nearby rings. This distributes a large
shape across many tasks and deduplicates polygons before the shuffle. A NumPy plane sweep then computes the area of
each group, and Spark sums the results.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, explode_outer, expr

# Edges that cross by less than this fraction of the geometry's height within the strip are treated as touching.
_CROSSING_TOLERANCE = 1e-13


def union_areas(rings: DataFrame, key: str, strip_width: float) -> DataFrame:
    """Return one row per ``key`` with the ``area`` of its shape, or 0 if it has no points."""
    return _aggregate_areas(
        _assign_strips(rings, [key], strip_width, is_cover=False), key, strip_width
    ).drop("covered_area")


def covered_areas(
    rings: DataFrame, key: str, cover: DataFrame, strip_width: float
) -> DataFrame:
    """Return one row per ``key`` with its ``area`` and the ``covered_area`` inside the union of ``cover``."""
    shapes = _assign_strips(rings, [key], strip_width, is_cover=False)
    bands = explode(_grid_cell_range("ring.y", strip_width)).alias("band")
    cover_cells = _assign_strips(cover, [], strip_width, is_cover=True).select(
        "*", bands
    )
    candidate_rings = (
        shapes.select(key, "strip", bands)
        .distinct()
        .join(cover_cells, ["strip", "band"])
        .drop("band")
    )
    return _aggregate_areas(shapes.unionByName(candidate_rings), key, strip_width)


def _assign_strips(
    rings: DataFrame, keys: list[str], width: float, is_cover: bool
) -> DataFrame:
    """Explode each ``ring`` into one row per ``strip`` it overlaps. Empty rings get a null strip."""
    finite_rings = rings.withColumn(
        "points", expr("filter(points, p -> abs(p.x + p.y) < double('Infinity'))")
    )
    ring = expr(
        f"struct({is_cover} AS is_cover, polygon_id, is_hole, points.x AS x, points.y AS y) AS ring"
    )
    return finite_rings.select(
        *keys, ring, explode_outer(_grid_cell_range("points.x", width)).alias("strip")
    )


def _grid_cell_range(coordinates: str, width: float) -> Column:
    return expr(
        f"sequence(floor(array_min({coordinates}) / {width}D), floor(array_max({coordinates}) / {width}D))"
    )


def _aggregate_areas(rings_by_strip: DataFrame, key: str, width: float) -> DataFrame:
    @arrow_udf("array<double>")
    def compute_areas(rings: pa.Array, strips: pa.Array) -> pa.Array:
        areas = [
            (
                strip_areas(strip_rings, strip * width, (strip + 1) * width)
                if len(strip_rings)
                else (0.0, 0.0)
            )
            for strip_rings, strip in zip(
                rings.to_numpy(zero_copy_only=False), strips.to_pylist()
            )
        ]
        return pa.array(areas, pa.list_(pa.float64()))

    return (
        rings_by_strip.groupBy(key, "strip")
        .agg(expr("collect_set(ring) FILTER (WHERE strip IS NOT NULL) AS rings"))
        .withColumn("areas", compute_areas("rings", "strip"))
        .groupBy(key)
        .agg(expr("sum(areas[0]) AS area"), expr("sum(areas[1]) AS covered_area"))
    )


def strip_areas(rings: Sequence[dict], west: float, east: float) -> tuple[float, float]:
    """Return the area of a shape between two x coordinates, and the part of that area inside the cover rings.

    In a slab where no edges end or cross, adjacent edges bound a trapezoid that is entirely inside or entirely outside.
    Cumulative sums over the edges from south to north (winding numbers) determine which. Rings are closed, so the sums
    return to zero at the top of each slab, and a single pass handles all slabs.
    """
    edges = _Edges.of(rings, west, east)
    if len(rings) == 1 and not rings[0]["is_hole"]:
        midpoint_y = edges.height(slice(None), (edges.west + edges.east) / 2)
        return float(-(edges.step * (edges.east - edges.west)) @ midpoint_y), 0.0

    edge_idx, trapezoid_areas = _sort_edges_by_slab(edges)
    by_polygon = np.argsort(edges.polygon[edge_idx], kind="stable")
    inside_delta = np.empty(len(edge_idx), int)
    inside_delta[by_polygon] = np.diff(
        (np.cumsum(edges.step[edge_idx][by_polygon]) > 0).astype(int), prepend=0
    )
    in_shape = np.cumsum(inside_delta * ~edges.is_cover[edge_idx])[:-1] > 0
    in_cover = np.cumsum(inside_delta * edges.is_cover[edge_idx])[:-1] > 0
    return float(trapezoid_areas[in_shape].sum()), float(
        trapezoid_areas[in_shape & in_cover].sum()
    )


class _Edges(NamedTuple):
    """Edges clipped to a strip, stored as parallel arrays. Vertical edges contribute no area and are omitted.

    ``step`` is +1 where crossing the edge northwards enters an exterior ring or leaves a hole, and -1 otherwise.
    """

    west: np.ndarray
    east: np.ndarray
    west_y: np.ndarray
    slope: np.ndarray
    step: np.ndarray
    polygon: np.ndarray
    is_cover: np.ndarray

    @classmethod
    def of(cls, rings: Sequence[dict], west: float, east: float) -> "_Edges":
        ring_edges = []
        for ring in rings:
            x, y = ring["x"], ring["y"] - rings[0]["y"][0]
            dx = x[1:] - x[:-1]
            dy = y[1:] - y[:-1]
            clipped = x.clip(west, east)
            orientation = -np.sign(dx @ (y[1:] + y[:-1])) * (
                -1 if ring["is_hole"] else 1
            )
            idx = np.flatnonzero(clipped[1:] != clipped[:-1])
            x_min = np.minimum(clipped[idx], clipped[idx + 1])
            x_max = np.maximum(clipped[idx], clipped[idx + 1])
            slope = dy[idx] / dx[idx]
            step = orientation * np.sign(dx[idx])
            labels = (
                np.full(len(idx), ring[field]) for field in ("polygon_id", "is_cover")
            )
            ring_edges.append(
                (x_min, x_max, y[idx] + slope * (x_min - x[idx]), slope, step, *labels)
            )
        return cls(*map(np.concatenate, zip(*ring_edges)))

    def height(self, edge_idx: np.ndarray | slice, x: np.ndarray) -> np.ndarray:
        return self.west_y[edge_idx] + self.slope[edge_idx] * (x - self.west[edge_idx])


def _sort_edges_by_slab(edges: _Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return edge indices sorted by slab, then south to north, and the area between consecutive entries.

    Slabs are first split at edge endpoints, then split again wherever two adjacent edges intersect.
    """
    tolerance = _CROSSING_TOLERANCE * np.abs(edges.west_y).max(initial=0)
    slab_bounds = np.union1d(edges.west, edges.east)
    while True:
        first = np.searchsorted(slab_bounds, edges.west)
        last = np.searchsorted(slab_bounds, edges.east)
        edge_idx = np.repeat(np.arange(len(first)), last - first)
        slab = np.arange(len(edge_idx)) - (np.cumsum(last - first) - last)[edge_idx]
        left_y = edges.height(edge_idx, slab_bounds[slab])
        right_y = edges.height(edge_idx, slab_bounds[slab + 1])
        sort_order = np.lexsort((left_y + right_y, slab))
        slab = slab[sort_order]
        left_gap = np.diff(left_y[sort_order])
        right_gap = np.diff(right_y[sort_order])
        start = slab_bounds[slab[:-1]]
        width = np.diff(slab_bounds)[slab[:-1]]
        crossed = (np.diff(slab) == 0) & (np.minimum(left_gap, right_gap) < -tolerance)
        intersections = (
            start[crossed]
            + (width * left_gap)[crossed] / (left_gap - right_gap)[crossed]
        )
        if np.isin(intersections, slab_bounds).all():
            return edge_idx[sort_order], width * (left_gap + right_gap) / 2
        slab_bounds = np.union1d(slab_bounds, intersections)
