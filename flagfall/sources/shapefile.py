"""Parse polygon shapefiles: rings from the ``.shp``, zone ids from the ``.dbf`` and the CRS from the ``.prj``.

Byte offsets follow the ESRI Shapefile Technical Description (1998) and the dBASE III table format.
"""

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.functions.geometry import (
    LambertConformalConic,
    LongitudeLatitude,
    Plane,
    signed_area,
)

# Shapefile magic number, and the shape type codes for Polygon, PolygonZ and PolygonM.
_FILE_CODE = 9994
_POLYGON_TYPES = (5, 15, 25)

_ID_FIELD = b"locationid"

_DECODED_SCHEMA = pa.schema(
    {
        "file_stem": pa.string(),
        "crs_name": pa.string(),
        "record_no": pa.int32(),
        "zone_id": pa.string(),
        "ring_no": pa.int32(),
        "x": pa.list_(pa.float64()),
        "y": pa.list_(pa.float64()),
    }
)


def shapefile_rings(files: DataFrame) -> DataFrame:
    """Return one row per polygon ring of the shapefiles in ``files`` (``file_name``, ``file_bytes``).

    Files with the same stem form one shapefile, which is skipped unless its ``.shp`` and ``.dbf`` are readable.
    A record without geometry produces one row with null ``points``.
    """
    components = files.selectExpr(
        r"regexp_replace(file_name, r'\.[^./]*\z', '') AS file_stem",
        "substring_index(file_name, '.', -1) AS extension",
        "file_bytes",
    ).where("extension IN ('shp', 'dbf', 'prj')")
    shapefiles = components.groupBy("file_stem").agg(
        expr("first(file_bytes) FILTER (WHERE extension = 'shp') AS shp"),
        expr("first(file_bytes) FILTER (WHERE extension = 'dbf') AS dbf"),
        expr("first(string(file_bytes)) FILTER (WHERE extension = 'prj') AS prj"),
    )
    complete_shapefiles = shapefiles.where(
        "shp IS NOT NULL AND dbf IS NOT NULL"
    ).selectExpr(
        "file_stem",
        "shp",
        "dbf",
        """get(regexp_extract_all(prj, '"([^"]*)"'), 0) AS crs_name""",
    )
    rings = complete_shapefiles.mapInArrow(
        _decode_batches, from_arrow_schema(_DECODED_SCHEMA)
    )
    return rings.selectExpr(
        "file_stem",
        "crs_name",
        "record_no",
        "ring_no",
        "try_cast(try_cast(zone_id AS decimal(38, 15)) AS bigint) AS locationid",
        "arrays_zip(x, y) AS points",
    ).withColumn("is_hole", signed_area("points") > 0)


def parse_plane(wkt: str) -> Plane:
    """Parse the CRS from the WKT in a ``.prj`` file. Raises ``ValueError`` for an unsupported projection."""
    if wkt.lstrip().startswith("GEOGCS"):
        return LongitudeLatitude()
    parameters = {
        name.lower(): float(value)
        for name, value in re.findall(r'PARAMETER\["(\w+)",([^\],]+)', wkt)
    }
    if (
        "lambert_conformal_conic" not in wkt.lower()
        or "standard_parallel_2" not in parameters
    ):
        raise ValueError(
            f"Zones must be in degrees or in a two-parallel Lambert conformal conic plane, not {wkt}"
        )
    semi_major, inverse_flattening = re.findall(
        r'SPHEROID\["[^"]*",([^,]+),([^\],]+)', wkt
    )[0]
    return LambertConformalConic(
        semi_major_metres=float(semi_major),
        inverse_flattening=float(inverse_flattening),
        first_parallel=parameters["standard_parallel_1"],
        second_parallel=parameters["standard_parallel_2"],
        origin_latitude=parameters["latitude_of_origin"],
        origin_longitude=parameters["central_meridian"],
        false_easting=parameters["false_easting"],
        false_northing=parameters["false_northing"],
        metres_per_unit=float(re.findall(r'UNIT\["[^"]*",([^\],]+)', wkt)[-1]),
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            try:
                zone_ids = dict(enumerate(_parse_zone_ids(file["dbf"]), 1))
                records = list(_parse_shp_records(file["shp"]))
            except (ValueError, struct.error):
                continue
            rows = [
                (
                    file["file_stem"],
                    file["crs_name"],
                    record_no,
                    zone_ids.get(record_no),
                    ring_no,
                    x,
                    y,
                )
                for record_no, rings in enumerate(records, 1)
                for ring_no, (x, y) in enumerate(rings or [(None, None)], 1)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_DECODED_SCHEMA))
            )


def _parse_shp_records(shp: bytes) -> Iterator[list[np.ndarray]]:
    """Yield each record's rings as arrays of x and y coordinates."""
    if len(shp) < 100 or struct.unpack_from(">i", shp) != (_FILE_CODE,):
        raise ValueError("Not a shapefile")
    offset = 100
    while offset < len(shp):
        (word_count,) = struct.unpack_from(">I", shp, offset + 4)
        content = shp[offset + 8 : offset + 8 + 2 * word_count]
        offset += 8 + 2 * word_count
        if struct.unpack_from("<i", content)[0] not in _POLYGON_TYPES:
            yield []
            continue
        ring_count, point_count = struct.unpack_from("<II", content, 36)
        ring_starts = np.frombuffer(content, "<i4", ring_count, 44)
        points = np.frombuffer(
            content, "<f8", 2 * point_count, 44 + 4 * ring_count
        ).reshape(-1, 2)
        yield [ring.T.copy() for ring in np.split(points, ring_starts[1:])]


def _parse_zone_ids(dbf: bytes) -> list[str]:
    """Return each record's zone id as a string, or an empty list if the table has no zone id field."""
    record_count, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    end = header_size + record_count * record_size
    if not 32 < header_size <= end <= len(dbf):
        raise ValueError("Not a complete dBASE table")
    field_start = header_size + 1
    for descriptor_offset in range(32, header_size - 32, 32):
        name, length = struct.unpack_from("<11s5xB", dbf, descriptor_offset)
        if name.split(b"\0")[0].lower() == _ID_FIELD:
            return [
                dbf[pos : pos + length].decode("latin-1").strip()
                for pos in range(field_start, end, record_size)
            ]
        field_start += length
    return []
