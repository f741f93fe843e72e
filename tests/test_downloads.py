"""Tests for the source file readers, on individual files and on a complete download directory."""

import json
import struct
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from flagfall.functions.geometry import LongitudeLatitude
from flagfall.plans.etl.processed import build_processed_trips
from flagfall.plans.etl.raw import load_raw_trips, raw_file_profile
from flagfall.plans.exploration.places import borough_revenue
from flagfall.plans.features.zone_hours import zone_hour_context_features
from flagfall.plans.quality.raw_files import (
    raw_validity_suite,
    schema_drift_report,
    validate_raw_months,
)
from flagfall.plans.zones.files import (
    read_boundary_geojson,
    read_zone_lookup_csv,
    read_zone_shapefile,
)
from flagfall.schemas import DROPOFF, PICKUP
from flagfall.sources.monthly_files import describe_files
from flagfall.sources.shapefile import parse_plane
from tests import town
from tests.compare import rows
from tests.town import box, file_of, trip

PRJ = (
    'PROJCS["Town_Feet",GEOGCS["Town",DATUM["Town",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
    'UNIT["Degree",0.0174532925199433]],PROJECTION["Lambert_Conformal_Conic"],PARAMETER["False_Easting",984250.0],'
    'PARAMETER["False_Northing",0.0],PARAMETER["Central_Meridian",-74.0],PARAMETER["Standard_Parallel_1",40.666667],'
    'PARAMETER["Standard_Parallel_2",41.033333],PARAMETER["Latitude_Of_Origin",40.166667],UNIT["Foot_US",0.3048006096]]'
)


def shp(records: list[list | None]) -> bytes:
    body = b""
    for record_no, rings in enumerate(records, 1):
        content = struct.pack("<i", 0)
        if rings:
            ring_offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            coordinates = [value for ring in rings for point in ring for value in point]
            content = struct.pack("<i32x2i", 5, len(rings), len(coordinates) // 2)
            content += struct.pack(
                f"<{len(ring_offsets)}i{len(coordinates)}d", *ring_offsets, *coordinates
            )
        body += struct.pack(">2i", record_no, len(content) // 2) + content
    return struct.pack(">i20xi72x", 9994, 50 + len(body) // 2) + body


def dbf(zone_ids: list) -> bytes:
    fields = struct.pack("<11sc4xB15x", b"zone", b"C", 3) + struct.pack(
        "<11sc4xB15x", b"LocationID", b"N", 6
    )
    records = "".join(f" abc{zone_id:>6}" for zone_id in zone_ids).encode()
    return (
        struct.pack("<B3xIHH20x", 3, len(zone_ids), 97, 10) + fields + b"\r" + records
    )


def test_shapefiles_round_trip(spark, tmp_path):
    exterior = box(0.1, 0, 4, 4)[::-1]
    hole = box(1, 1, 2, 2)
    shp_bytes = shp([[exterior, hole], None, [exterior]])
    dbf_bytes = dbf([7, 8, ""])
    files = {
        "a/map.v1.shp": shp_bytes,
        "a/map.v1.dbf": dbf_bytes,
        "a/map.v1.prj": PRJ.encode(),
    }
    files |= {"bare.shp": shp_bytes, "bare.dbf": dbf_bytes}
    # Simulate corrupt shapefiles: a missing .dbf, a truncated .shp and an invalid .dbf.
    files |= {"lone.shp": shp_bytes, "cut.shp": shp_bytes[:-9], "cut.dbf": dbf_bytes}
    files |= {"text.shp": shp_bytes, "text.dbf": b"no table" * 9}
    assert rows(
        read_zone_shapefile(
            spark, town.build_input_folder(tmp_path, zone_files=files.items())
        )
    ) == [
        (stem, record_no, ring_no, point_no, zone, ring is hole, x, y, crs_name)
        for stem, crs_name in (("a/map.v1", "Town_Feet"), ("bare", None))
        for record_no, ring_no, zone, ring in (
            (1, 1, 7, exterior),
            (1, 2, 7, hole),
            (3, 1, None, exterior),
        )
        for point_no, (x, y) in enumerate(ring, 1)
    ]


def test_accepts_only_supported_projections():
    assert parse_plane('GEOGCS["Degrees"]') == LongitudeLatitude()
    with pytest.raises(ValueError):
        parse_plane(PRJ.replace("Lambert_Conformal_Conic", "Transverse_Mercator"))


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": 'LocationID,Borough,Zone\n1,Bronx,"Pier, ""Old""\nEnd"\n1,,Café \n1.5,Bronx,x\ntbd,Bronx,""\n',
        "b.csv": f"\ufeffZone,LocationID,Borough\r\n{'long' * 50_000},1,Queens\r\n",
        "c.txt": "LocationID\n1\n",
    }
    data_dir = town.build_input_folder(
        tmp_path, zone_files=[(name, text.encode()) for name, text in files.items()]
    )
    assert rows(read_zone_lookup_csv(spark, data_dir)) == [
        ("a.csv", None, "Bronx", None, False),
        ("a.csv", None, "Bronx", "x", False),
        ("a.csv", 1, None, "Café ", True),
        ("a.csv", 1, "Bronx", 'Pier, "Old"\nEnd', True),
        ("b.csv", 1, "Queens", "long" * 50_000, False),
    ]


def test_boundary_reader_skips_invalid_polygons(spark, tmp_path):
    ring = [[0, 0, 9], [1.5, 0, 9], [0, 1, 9], [0, 0, 9]]
    polygon = json.dumps({"coordinates": [ring], "type": "Polygon"}, indent=2)
    # Simulate malformed GeoJSON: truncation, trailing characters, and coordinates with the wrong nesting or type.
    replacements = [
        ("Polygon", "MultiPolygon"),
        ("Polygon", "MultiLineString"),
        ("1.5", '"a"'),
        ("1.5", "null"),
    ]
    malformed = [
        None,
        polygon[:-1],
        polygon + " x",
        *(polygon.replace(*replacement) for replacement in replacements),
    ]
    points_df = read_boundary_geojson(
        spark,
        town.build_input_folder(
            tmp_path, crz_boundary=enumerate([polygon, *malformed])
        ),
    )
    assert rows(points_df) == [
        (0, 1, 1, point_no, x, y) for point_no, (x, y, _) in enumerate(ring, 1)
    ]


TRIPS = [
    trip("2023-01-02 08:00", passenger_count=2, airport_fee=1.25),
    trip(
        "2024-03-10 02:30:00.000001",
        pulocationid=2,
        passenger_count=3,
        airport_fee=1.75,
    ),
    trip("2025-03-10 08:00", pulocationid=5, cbd_congestion_fee=0.75),
]


def write_month(
    path: Path, schema_version: str, trips: list[dict], **type_overrides: pa.DataType
) -> None:
    table = pa.Table.from_pylist(
        trips, pa.schema(town.trip_schema(schema_version) | type_overrides)
    )
    renames = {"pulocationid": "PULocationID"} | (
        {} if schema_version == "trips_v1" else {"airport_fee": "Airport_fee"}
    )
    path.parent.mkdir(exist_ok=True)
    pq.write_table(table.rename_columns(renames), path)


@pytest.fixture
def downloads(tmp_path) -> Path:
    """Write the test dataset as a directory of raw downloads.

    Includes three schema versions, nanosecond timestamps, a month stored as part files, an empty month
    and unrelated files.
    """
    raw_dir = tmp_path / "raw files"
    write_month(raw_dir / file_of("2022-12"), "trips_v1", TRIPS[:1])
    write_month(raw_dir / file_of("2023-01"), "trips_v1", TRIPS[:1])
    write_month(raw_dir / file_of("2023-02"), "trips_v2", [])
    nanosecond_types = dict.fromkeys((PICKUP, DROPOFF), pa.timestamp("ns"))
    write_month(
        raw_dir / file_of("2024-03"), "trips_v2", TRIPS[1:2], **nanosecond_types
    )
    write_month(
        raw_dir / file_of("2025-03") / "part-0.parquet",
        "trips_v3",
        TRIPS[2:],
        extra=pa.null(),
    )
    write_month(raw_dir / file_of("2025-03 (1)"), "trips_v3", TRIPS[2:])
    (raw_dir / "notes.txt").write_text("not a table")

    lookup = "".join(
        f"{zone},{borough},{name}\n"
        for zone, borough, name in town.ZONES + town.ZONES[:1]
    )
    (raw_dir / "taxi_zone_lookup.csv").write_text(f"LocationID,Borough,Zone\n{lookup}")
    (raw_dir / "taxi_zones.shp").write_bytes(
        shp([[ring[::-1]] for ring in town.ZONE_RINGS.values()])
    )
    (raw_dir / "taxi_zones.dbf").write_bytes(dbf(list(town.ZONE_RINGS)))
    (raw_dir / "taxi_zones.prj").write_text(PRJ)
    (raw_dir / "mta_crz.geojson").write_text(
        json.dumps({"features": [{"geometry": town.TOLL_AREA}]}, indent=1)
    )
    (raw_dir / "holidays.csv").write_text(
        "holiday_date,holiday_name\n2025-03-10,Founders' Day\n"
    )
    snow_response = town.weather_response(1, ["2025-03-10T08:00"], snowfall=[2])
    (raw_dir / "weather_responses").mkdir()
    (raw_dir / "weather_responses" / "2025.json").write_text(
        snow_response["response_json"]
    )
    return raw_dir


def test_files_with_schema_drift_load_as_one_table(spark, downloads):
    assert rows(raw_file_profile(spark, str(downloads)).drop("last_pickup")) == [
        (file_of("2023-01"), 1, datetime(2023, 1, 2, 8), 2.0, 1.25, None),
        (file_of("2023-02"), 0, None, None, None, None),
        (file_of("2024-03"), 1, datetime(2024, 3, 10, 2, 30, 0, 1), 3.0, 1.75, None),
        (file_of("2025-03"), 1, datetime(2025, 3, 10, 8), None, None, 0.75),
    ]
    renames_df = schema_drift_report(spark, str(downloads)).filter(
        "change_kind = 'renamed'"
    )
    assert rows(renames_df) == [
        (file_of("2023-02"), "airport_fee", "renamed", "airport_fee", "Airport_fee")
    ]


def test_downloads_and_tables_produce_same_processed_trips(spark, downloads, tmp_path):
    expected_df = build_processed_trips(spark, town.build_input_folder(tmp_path, TRIPS))
    assert rows(build_processed_trips(spark, str(downloads))) == rows(expected_df)


def test_loads_weather_and_holidays_from_source_files(spark, downloads):
    features_df = zone_hour_context_features(spark, str(downloads))
    assert rows(
        features_df, "pulocationid", "crz_overlap_fraction", "is_holiday", "snowfall"
    ) == [
        (1, 1.0, False, None),
        (2, 0.5, False, None),
        (5, 0.0, True, 2.0),
    ]


def test_corrupt_file_fails_load_and_is_reported_by_validation(spark, downloads):
    # Simulate a truncated download.
    (downloads / file_of("2025-04")).write_bytes(b"PAR1 and no more")
    with pytest.raises(ValueError, match="2025-04"):
        load_raw_trips(spark, str(downloads))
    failed_suites_df = validate_raw_months(spark, str(downloads)).filter(
        "checks_passed = 0"
    )
    suites = ("raw_trip_schema", "raw_trip_validity")
    assert rows(failed_suites_df, "file_name", "suite") == [
        (file_of("2025-04"), suite) for suite in suites
    ]


def test_reader_uses_parquet_types_regardless_of_writer_metadata(spark, downloads):
    trips = [
        trip(
            "2025-04-01 08:00",
            fare_amount=-1.0,
            store_and_fwd_flag="N",
            extra=Decimal("1.50"),
        )
    ] * 3
    type_overrides = {
        "store_and_fwd_flag": pa.dictionary(pa.int8(), pa.string()),
        "extra": pa.decimal128(6, 2),
    }
    write_month(
        downloads / file_of("2025-04"),
        "trips_v3",
        trips,
        dolocationid=pa.uint16(),
        **type_overrides,
    )
    april_file_literal = f"'{file_of('2025-04')}'"
    loaded_df = load_raw_trips(spark, str(downloads)).filter(
        f"source_file = {april_file_literal}"
    )
    assert (
        rows(loaded_df, "store_and_fwd_flag", "extra", "dolocationid")
        == [("N", 1.5, 3)] * 3
    )
    failed_checks_df = raw_validity_suite(spark, str(downloads)).filter("NOT success")
    assert rows(failed_checks_df) == [
        (file_of("2025-04"), "between", "fare_amount", False, 3, 3, 100.0)
    ]


def test_unreadable_column_fails_its_check_without_blocking_others(spark, downloads):
    trips = [trip("2025-04-01 08:00", fare_amount=[1.0], trip_distance=-1.0)]
    write_month(
        downloads / file_of("2025-04"),
        "trips_v3",
        trips,
        fare_amount=pa.list_(pa.float64()),
    )
    with pytest.raises(ValueError, match="2025-04.*fare_amount"):
        load_raw_trips(spark, str(downloads))
    failed_checks_df = raw_validity_suite(spark, str(downloads)).filter("NOT success")
    counts = rows(failed_checks_df, "column_name", "element_count", "unexpected_count")
    assert counts == [("fare_amount", 1, None), ("trip_distance", 1, 1)]


def test_storage_error_is_not_treated_as_corrupt_file(spark, downloads):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        describe_files(spark, str(downloads), [file_of("2030-01")]).collect()


def test_rejects_lookup_with_conflicting_records_for_join_key(spark, downloads):
    (downloads / "taxi_zone_lookup.csv").write_text(
        "LocationID,Borough,Zone\n1,Bronx,One\n1,Queens,Other\n"
    )
    with pytest.raises(SparkRuntimeException, match="conflicting records for id 1"):
        borough_revenue(spark, str(downloads)).collect()
