"""Readers for the two supported input folder formats: Parquet tables and raw downloaded files."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from flagfall import storage
from flagfall.functions.geometry import CITY_PLANE, Plane
from flagfall.schemas import TRIP_TYPES, to_ddl, harmonize_schema
from flagfall.sources import geojson, monthly_files, shapefile, weather, zone_csv
from flagfall.sources.listing import LISTING_SCHEMA, TRIP_FILE_PATTERN, trip_files

_PRE_TOLL_TYPES = {
    name: dtype for name, dtype in TRIP_TYPES.items() if name != "cbd_congestion_fee"
}
_TYPE_OVERRIDES = {
    "vendorid": "int",
    "passenger_count": "bigint",
    "ratecodeid": "bigint",
    "pulocationid": "int",
    "dolocationid": "int",
}

# Column types of the raw trip tables, one table per published schema version of the monthly files.
LAYOUTS = {
    "trips_v1": _PRE_TOLL_TYPES,
    "trips_v2": _PRE_TOLL_TYPES | _TYPE_OVERRIDES,
    "trips_v3": TRIP_TYPES | _TYPE_OVERRIDES,
}
FIRST_LAYOUT = "trips_v1"
CURRENT_LAYOUT = "trips_v3"

_REISSUED_TABLE = "trips_reissued.parquet"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_SCHEMAS = {
    "trip_files": LISTING_SCHEMA,
    "zone_files": "file_name string, file_bytes binary",
    "zone_lookup": "locationid bigint, borough string, zone_name string",
    "zone_shapes": "objectid bigint, locationid bigint, polygons array<array<array<struct<x double, y double>>>>",
    "crz_boundary": "feature_id bigint, geometry_json string",
    "weather_responses": (
        "response_id bigint, fetched_at timestamp_ntz, start_date date, end_date date, response_json string"
    ),
    "holiday_calendar": "holiday_date date, holiday_name string",
}


class Inputs(ABC):
    """Interface to the job inputs. Inputs are opened lazily, so a folder only needs the ones its jobs use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the raw folder listing: a unique ``file_name`` and the source columns as ``footer``."""

    @abstractmethod
    def raw_trips(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Return ``source_file`` and the trip columns in the common schema, from the given files (default: all)."""

    def readable_trips(self) -> tuple[DataFrame, dict[str, list[str]]]:
        """Return the readable data of ``raw_trips`` and the unreadable columns per file, for diagnostics."""
        return self.raw_trips(), {}

    @abstractmethod
    def trip_parts(self) -> DataFrame:
        """Return ``path``, ``length`` and ``modificationTime`` for each raw trip Parquet file without opening it."""

    @abstractmethod
    def trips_in_parts(self, paths: Sequence[str]) -> DataFrame:
        """Like ``raw_trips``, but read one or more paths from ``trip_parts``."""

    @abstractmethod
    def zone_files(self) -> DataFrame:
        """Return the zone map files as ``file_name`` and ``file_bytes``."""

    @abstractmethod
    def zone_lookup(self) -> DataFrame:
        """Return one row per ``locationid``, with its ``borough`` and ``zone_name``."""

    @abstractmethod
    def zone_rings(self) -> DataFrame:
        """Return one row per ring: ``locationid``, ``record_id``, ``polygon_id``, ``is_hole`` and ``points``.

        A record without geometry produces one row with null points.
        """

    @abstractmethod
    def plane(self) -> Plane:
        """Return the coordinate reference system of the zone rings."""

    @abstractmethod
    def boundary_features(self) -> DataFrame:
        """Return the toll area's features as ``feature_id`` and ``geometry_json``, in longitude and latitude."""

    @abstractmethod
    def weather_responses(self) -> DataFrame:
        """Return ``response_id``, ``fetched_at``, ``start_date``, ``end_date`` and ``response_json``."""

    @abstractmethod
    def holidays(self) -> DataFrame:
        """Return ``holiday_date`` and ``holiday_name``. Dates are not necessarily unique."""

    def _parts(self, pattern: str) -> DataFrame:
        return self.spark.read.load(f"{self.folder}/{pattern}", "binaryFile").drop(
            "content"
        )


class TableFolder(Inputs):
    """A folder of Parquet tables named ``<table>.parquet``, each a single file or a folder of part files."""

    def listing(self) -> DataFrame:
        return self._table("trip_files")

    def raw_trips(self, file_names: Sequence[str] | None = None) -> DataFrame:
        # The later schemas differ only by an added column, which Parquet reads as null, so they can share a scan.
        scans = {
            FIRST_LAYOUT: [FIRST_LAYOUT],
            CURRENT_LAYOUT: [name for name in LAYOUTS if name != FIRST_LAYOUT],
        }
        tables = [
            self._read(_raw_schema(layout), *names) for layout, names in scans.items()
        ]
        trips = reduce(
            DataFrame.union,
            (harmonize_schema(table, "source_file") for table in tables),
        )
        return (
            trips
            if file_names is None
            else trips.filter(col("source_file").isin(*file_names))
        )

    def trip_parts(self) -> DataFrame:
        return self._parts(f"{{{','.join(LAYOUTS)}}}.parquet")

    def trips_in_parts(self, paths: Sequence[str]) -> DataFrame:
        by_layout = {
            name: [path for path in paths if f"{name}.parquet" in path.split("/")[-2:]]
            for name in LAYOUTS
        }
        tables = [
            self.spark.read.schema(_raw_schema(name)).parquet(*parts)
            for name, parts in by_layout.items()
            if parts
        ]
        return reduce(
            DataFrame.union,
            (harmonize_schema(table, "source_file") for table in tables),
        )

    def raw_trip_stream(
        self, layouts: Sequence[str], max_files_per_batch: int
    ) -> DataFrame:
        """Read each given raw table with its own schema and union them into one stream in the common schema."""
        # The file source rejects a direct path to a single file, but accepts a glob that matches it.
        readers = {
            name: _file_stream(self.spark, _raw_schema(name), max_files_per_batch)
            for name in layouts
        }
        streams = [
            reader.parquet(f"{self.folder}/{{{name}.parquet}}")
            for name, reader in readers.items()
        ]
        return reduce(
            DataFrame.union,
            (harmonize_schema(stream, "source_file") for stream in streams),
        )

    def reissued_parts(self) -> DataFrame:
        return self._parts(_REISSUED_TABLE)

    def reissued_trips(self, paths: Sequence[str] = ()) -> DataFrame:
        """Read full-file corrections from ``paths`` (default: all): ``source_file``, ``edition`` and trip columns."""
        reader = self.spark.read.schema(f"edition int, {_raw_schema(CURRENT_LAYOUT)}")
        return harmonize_schema(
            reader.parquet(*paths or [f"{self.folder}/{_REISSUED_TABLE}"]),
            "source_file",
            "edition",
        )

    def zone_files(self) -> DataFrame:
        return self._table("zone_files")

    def zone_lookup(self) -> DataFrame:
        return self._table("zone_lookup")

    def zone_rings(self) -> DataFrame:
        return (
            self._table("zone_shapes")
            .selectExpr(
                "locationid",
                "objectid AS record_id",
                "explode_outer(polygons) AS polygon",
            )
            .selectExpr("*", "xxhash64(polygon) AS polygon_id")
            .selectExpr("*", "posexplode_outer(polygon) AS (ring_index, points)")
            .selectExpr(
                "locationid",
                "record_id",
                "polygon_id",
                "ring_index > 0 AS is_hole",
                "points",
            )
        )

    def plane(self) -> Plane:
        return CITY_PLANE

    def boundary_features(self) -> DataFrame:
        return self._table("crz_boundary")

    def weather_responses(self) -> DataFrame:
        return self._table("weather_responses")

    def holidays(self) -> DataFrame:
        return self._table("holiday_calendar")

    def _table(self, name: str) -> DataFrame:
        return self._read(_SCHEMAS[name], name)

    def _read(self, schema: str, *table_names: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}.parquet" for name in table_names)
        )


class DownloadFolder(Inputs):
    """A folder of files as they are published, with the JSON files of ``weather_responses/`` and ``holidays.csv``."""

    # File names used by the upstream publishers.
    TRIPS = "yellow_tripdata_*.parquet"
    LOOKUP = "taxi_zone_lookup.csv"
    SHAPEFILE = "taxi_zones"
    BOUNDARY = "mta_crz.geojson"

    def listing(self) -> DataFrame:
        return self._listing

    def raw_trips(self, file_names: Sequence[str] | None = None) -> DataFrame:
        all_files = trip_files(self._listing)
        selected_files = (
            all_files
            if file_names is None
            else all_files.filter(col("file_name").isin(*file_names))
        )
        return monthly_files.read_months(selected_files, self.folder)

    def readable_trips(self) -> tuple[DataFrame, dict[str, list[str]]]:
        return monthly_files.read_months_permissive(
            trip_files(self._listing), self.folder
        )

    def trip_parts(self) -> DataFrame:
        return self._parts(self.TRIPS).filter(
            monthly_files.extract_trip_file_name("path").isNotNull()
        )

    def trip_part_stream(self, max_files_per_batch: int) -> DataFrame:
        """Stream the ``path`` of each new file that matches the trip file glob."""
        reader = _file_stream(self.spark, _BINARY_FILE_SCHEMA, max_files_per_batch)
        return reader.load(f"{self.folder}/{self.TRIPS}", "binaryFile").select("path")

    def trips_in_parts(self, paths: Sequence[str]) -> DataFrame:
        names = [
            re.search(rf"{TRIP_FILE_PATTERN}(/[^/]+)?\Z", path)[0] for path in paths
        ]
        return monthly_files.read_months(
            monthly_files.describe_files(self.spark, self.folder, names), self.folder
        )

    def zone_files(self) -> DataFrame:
        return self._files(f"{{{self.LOOKUP},{self.SHAPEFILE}.*}}")

    def zone_lookup(self) -> DataFrame:
        return zone_csv.deduplicate_lookup(
            zone_csv.parse_lookup_records(self._files(self.LOOKUP))
        )

    def zone_rings(self) -> DataFrame:
        rings = shapefile.shapefile_rings(self._files(f"{self.SHAPEFILE}.*")).filter(
            "locationid IS NOT NULL"
        )
        return rings.selectExpr(
            "locationid",
            "bigint(record_no) AS record_id",
            "bigint(record_no) AS polygon_id",
            "is_hole",
            "points",
        )

    def plane(self) -> Plane:
        return self._plane

    def boundary_features(self) -> DataFrame:
        return geojson.read_features(self.spark, f"{self.folder}/{self.BOUNDARY}")

    def weather_responses(self) -> DataFrame:
        return weather.read_response_files(
            self.spark, f"{self.folder}/weather_responses"
        )

    def holidays(self) -> DataFrame:
        path = f"{self.folder}/holidays.csv"
        return self.spark.read.csv(
            path, _SCHEMAS["holiday_calendar"], header=True, escape='"', mode="FAILFAST"
        )

    @cached_property
    def _listing(self) -> DataFrame:
        return storage.materialize(monthly_files.list_folder(self.spark, self.folder))

    @cached_property
    def _plane(self) -> Plane:
        prj_df = self.spark.read.text(
            f"{self.folder}/{self.SHAPEFILE}.prj", wholetext=True
        )
        return shapefile.parse_plane(prj_df.first().value)

    def _files(self, pattern: str) -> DataFrame:
        names = storage.list_names(self.spark, self.folder, pattern)
        if not names:
            raise FileNotFoundError(f"{self.folder} has no {pattern}")
        files = self.spark.read.load(
            [f"{self.folder}/{name}" for name in names], "binaryFile"
        )
        return files.selectExpr(
            "substring_index(path, '/', -1) AS file_name", "content AS file_bytes"
        )


def open_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Return a ``DownloadFolder`` if any file has a known download name, otherwise a ``TableFolder``."""
    patterns = (
        DownloadFolder.TRIPS,
        DownloadFolder.LOOKUP,
        f"{DownloadFolder.SHAPEFILE}.*",
        DownloadFolder.BOUNDARY,
    )
    has_downloads = storage.list_names(spark, folder, f"{{{','.join(patterns)}}}")
    return (
        DownloadFolder(spark, folder) if has_downloads else TableFolder(spark, folder)
    )


def _raw_schema(layout: str) -> str:
    return f"source_file string, {to_ddl(LAYOUTS[layout])}"


def _file_stream(
    spark: SparkSession, schema: str, max_files_per_batch: int
) -> DataStreamReader:
    # Copied files keep their original modification time, so raise maxFileAge to avoid skipping them.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )
