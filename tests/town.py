"""A made-up town of five square zones, and builders for small input folders.

Zones 1 to 4 lie in a row from west to east, and zone 5 is an island. The toll area covers zone 1 and exactly the
western half of zone 2, whose middle lies on the projection's central meridian.
"""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.schemas import DROPOFF, PICKUP
from flagfall.sources.inputs import CURRENT_LAYOUT, LAYOUTS

ZONE_SIDE_LENGTH = 1_000.0

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_POINT_TYPE = pa.struct({"x": pa.float64(), "y": pa.float64()})
_FOOTER_TYPE = pa.list_(
    pa.struct({"column_name": pa.string(), "column_type": pa.string()})
)


def trip_schema(layout: str) -> dict[str, pa.DataType]:
    return {name: _ARROW_TYPES[kind] for name, kind in LAYOUTS[layout].items()}


SCHEMAS = {
    layout: {"source_file": pa.string()} | trip_schema(layout) for layout in LAYOUTS
} | {
    "trips_reissued": {"source_file": pa.string(), "edition": pa.int32()}
    | trip_schema(CURRENT_LAYOUT),
    "trip_files": {"file_name": pa.string(), "footer": _FOOTER_TYPE},
    "zone_lookup": {
        "locationid": pa.int64(),
        "borough": pa.string(),
        "zone_name": pa.string(),
    },
    "zone_shapes": {
        "objectid": pa.int64(),
        "locationid": pa.int64(),
        "polygons": pa.list_(pa.list_(pa.list_(_POINT_TYPE))),
    },
    "crz_boundary": {"feature_id": pa.int64(), "geometry_json": pa.string()},
    "zone_files": {"file_name": pa.string(), "file_bytes": pa.binary()},
    "weather_responses": {
        "response_id": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "start_date": pa.date32(),
        "end_date": pa.date32(),
        "response_json": pa.string(),
    },
    "holiday_calendar": {"holiday_date": pa.date32(), "holiday_name": pa.string()},
}


def file_of(month: str) -> str:
    return f"yellow_tripdata_{month}.parquet"


def trip(pickup: str = "2025-03-10 08:00", minutes: float = 10, **changes) -> dict:
    """A valid trip from zone 1 to zone 3, in the file of its pickup month."""
    start = datetime.fromisoformat(pickup)
    times = {PICKUP: start, DROPOFF: start + timedelta(minutes=minutes)}
    ride = {
        "pulocationid": 1,
        "dolocationid": 3,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "total_amount": 12.5,
    }
    return {"source_file": file_of(pickup[:7]), **times, **ride, **changes}


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """A counterclockwise ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def weather_response(
    response_id: int, times: list[str], fetched: str = "2026-06-01", **measures: list
) -> dict:
    text = json.dumps({"hourly": {"time": times, **measures}})
    days = {"start_date": date(2025, 1, 1), "end_date": date(2025, 12, 31)}
    return {
        "response_id": response_id,
        "fetched_at": datetime.fromisoformat(fetched),
        **days,
        "response_json": text,
    }


ZONE_RINGS = {
    zone: box(
        982_750 + ZONE_SIDE_LENGTH * column,
        200_000.0,
        982_750 + ZONE_SIDE_LENGTH * (column + 1),
        200_000 + ZONE_SIDE_LENGTH,
    )
    for zone, column in {1: 0, 2: 1, 3: 2, 4: 3, 5: 6}.items()
}
TOLL_AREA = {"type": "Polygon", "coordinates": [box(-74.1, 40.6, -74.0, 40.8)]}
ZONES = [
    (1, "Manhattan", "SoHo"),
    (2, "Manhattan", "Central Park"),
    (3, "Queens", "JFK Airport"),
    (4, "Bronx", "Hillside"),
    (5, "Queens", "Island"),
]


def write_table(path: Path, name: str, records: Iterable[dict | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    named = [
        record if isinstance(record, dict) else dict(zip(SCHEMAS[name], record))
        for record in records
    ]
    pq.write_table(pa.Table.from_pylist(named, pa.schema(SCHEMAS[name])), path)


def append_trips(
    data_dir: str, trips: Iterable[dict], layout: str = CURRENT_LAYOUT
) -> None:
    """Add one more part to a raw trip table. It appears whole, as a running stream requires."""
    table = Path(data_dir) / f"{layout}.parquet"
    write_table(table / "_arriving", layout, trips)
    (table / "_arriving").rename(
        table / f"part-{len(list(table.glob('part-*')))}.parquet"
    )


def write_monthly_file(
    folder: Path, month: str, trips: Iterable[dict], layout: str = CURRENT_LAYOUT
) -> None:
    """Write or overwrite one monthly file in a folder of downloads."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(trips), pa.schema(trip_schema(layout))),
        folder / file_of(month),
    )


def build_input_folder(
    folder: Path, trips: Iterable[dict] = (), **tables: Iterable[dict | tuple]
) -> str:
    """Write the town with ``trips`` into a new input folder. Keyword arguments replace whole tables."""
    trips, folder = list(trips), folder / "tables"
    contents = {
        CURRENT_LAYOUT: trips,
        "trip_files": [
            (name, None) for name in {record["source_file"] for record in trips}
        ],
        "zone_lookup": ZONES,
        "zone_shapes": [(zone, zone, [[ring]]) for zone, ring in ZONE_RINGS.items()],
        "crz_boundary": [(1, json.dumps(TOLL_AREA))],
    } | tables
    for name in SCHEMAS:
        if name in LAYOUTS:
            append_trips(str(folder), contents.get(name, ()), name)
        else:
            write_table(folder / f"{name}.parquet", name, contents.get(name, ()))
    return str(folder)


class SimulatedCrash(Exception):
    """Stands for the process being killed."""


def stop(*args, **kwargs):
    raise SimulatedCrash
