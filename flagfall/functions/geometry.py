"""Column expressions and map projections for polygon rings (closed arrays of ``struct<x, y>`` points)."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def ring_segments(ring: str) -> Column:
    """Return a ring's segments (pairs of consecutive points) as an array of ``struct<a, b>``."""
    return expr(
        f"transform(slice({ring}, 2, size({ring})), (b, i) -> named_struct('a', {ring}[i], 'b', b))"
    )


def signed_area(ring: str) -> Column:
    """Return the signed area of a ring, positive for counterclockwise orientation.

    The y values are taken relative to the first point to avoid catastrophic cancellation with large map coordinates.
    """
    return expr(f"""
        aggregate(
            transform(
                slice({ring}, 2, size({ring})),
                (b, i) -> ({ring}[i].x - b.x) * (({ring}[i].y - {ring}[0].y) + (b.y - {ring}[0].y)) / 2),
            0D,
            (area, trapezoid) -> area + trapezoid)
    """)


@dataclass(frozen=True)
class LongitudeLatitude:
    """Unprojected geographic coordinates in degrees. One map unit is treated as one degree of latitude."""

    metres_per_unit: float = 111_320.0

    def project(self, ring: str) -> Column:
        """Return a ring of (longitude, latitude) points unchanged."""
        return col(ring)


@dataclass(frozen=True)
class LambertConformalConic:
    """The ellipsoidal projection with two standard parallels. Angles are in degrees, the false origin in map units.

    Formulas: Snyder, "Map Projections: A Working Manual" (USGS Professional Paper 1395), chapter 15.
    """

    semi_major_metres: float
    inverse_flattening: float
    first_parallel: float
    second_parallel: float
    origin_latitude: float
    origin_longitude: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    metres_per_unit: float = 1.0

    def project(self, ring: str) -> Column:
        """Project a ring of (longitude, latitude) points into this coordinate system."""
        e, cone = self._eccentricity, self._cone_constant
        equator_radius = (
            self._parallel_radius(self.first_parallel)
            / cone
            * math.exp(cone * self._isometric(self.first_parallel))
        )
        apex_y = self.false_northing + equator_radius * math.exp(
            -cone * self._isometric(self.origin_latitude)
        )

        isometric_latitude = (
            f"atanh(sin(radians(p.y))) - {e}D * atanh({e}D * sin(radians(p.y)))"
        )
        radius = f"{equator_radius}D * exp({-cone}D * ({isometric_latitude}))"
        angle = f"{cone}D * radians(p.x - ({self.origin_longitude}D))"
        return expr(f"""
            transform({ring}, p -> named_struct(
                'x', {self.false_easting}D + ({radius}) * sin({angle}),
                'y', {apex_y}D - ({radius}) * cos({angle})))
        """)

    @property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    @property
    def _cone_constant(self) -> float:
        lat1 = self.first_parallel
        lat2 = self.second_parallel
        if lat1 == lat2:
            return math.sin(math.radians(lat1))
        log_radius_ratio = math.log(
            self._parallel_radius(lat1) / self._parallel_radius(lat2)
        )
        return log_radius_ratio / (self._isometric(lat2) - self._isometric(lat1))

    def _isometric(self, latitude: float) -> float:
        sin_lat = math.sin(math.radians(latitude))
        e = self._eccentricity
        return math.atanh(sin_lat) - e * math.atanh(e * sin_lat)

    def _parallel_radius(self, latitude: float) -> float:
        angle = math.radians(latitude)
        metres = (
            self.semi_major_metres
            * math.cos(angle)
            / math.sqrt(1 - (self._eccentricity * math.sin(angle)) ** 2)
        )
        return metres / self.metres_per_unit


Plane = LambertConformalConic | LongitudeLatitude

# Projection of the city's zone map: GRS 80 ellipsoid, in US survey feet, with a false easting of 300 km.
CITY_PLANE = LambertConformalConic(
    semi_major_metres=6378137.0,
    inverse_flattening=298.257222101,
    first_parallel=40 + 40 / 60,
    second_parallel=41 + 2 / 60,
    origin_latitude=40 + 10 / 60,
    origin_longitude=-74.0,
    false_easting=984250.0,
    metres_per_unit=1200 / 3937,
)
