"""Base tables shared by most jobs, derived lazily from one input directory."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall.operators import cleaning, context, enrichment, volumes, zones
from flagfall.schemas import PICKUP, PROCESSED_TYPES, ZONE_NAME_COLUMNS, to_ddl
from flagfall.settings import DEFAULTS, Settings
from flagfall.sources import geojson, weather
from flagfall.sources.inputs import Inputs, open_inputs
from flagfall.storage import materialize

_FLAGS_SCHEMA = "pulocationid bigint, crz_overlap_fraction double, is_crz_zone boolean"


class Dataset:
    """Tables derived from ``data_dir`` with the given settings. Attributes are lazy query plans; no data is cached."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.settings = settings
        self._data_dir = data_dir

    @cached_property
    def inputs(self) -> Inputs:
        """The raw inputs, opened lazily so jobs that only read stored tables never access the input directory."""
        return open_inputs(self.spark, self._data_dir)

    def with_settings(self, settings: Settings) -> "Dataset":
        """Return a new dataset with the same inputs and the given settings."""
        dataset = Dataset(self.spark, self._data_dir, settings)
        dataset.inputs = self.inputs
        return dataset

    def materialize_zone_flags(self) -> "Dataset":
        """Materialize the zone flags for jobs that reuse them across multiple actions."""
        self.zone_flags = materialize(self.zone_flags)
        return self

    @cached_property
    def raw_trips(self) -> DataFrame:
        """All trip records in the common schema, with a ``source_file`` column."""
        return self.inputs.raw_trips()

    @cached_property
    def clean_trips(self) -> DataFrame:
        """The raw trips that pass the cleaning rules, otherwise unchanged."""
        return cleaning.filter_clean(self.raw_trips, self.settings)

    @cached_property
    def processed_trips(self) -> DataFrame:
        """Processed trips for the study window's months, read from ``trips_path`` if set or built from raw trips."""
        if self.settings.trips_path is None:
            return enrichment.enrich_clean_trips(
                self.clean_trips, self.zone_lookup, self.zone_flags, self.settings
            )
        stored_trips = self.spark.read.schema(to_ddl(PROCESSED_TYPES)).parquet(
            self.settings.trips_path
        )
        month_range = f"BETWEEN DATE '{self.settings.start}' AND DATE '{self.settings.last_month}'"
        return stored_trips.filter(
            f"make_date(pickup_year, pickup_month, 1) {month_range}"
        ).selectExpr(*PROCESSED_TYPES)

    @cached_property
    def trips(self) -> DataFrame:
        """Clean trips with calendar and timing columns.

        Stored trips already include the pickup zone attributes. For raw trips, these are joined after aggregation.
        """
        if self.settings.trips_path is None:
            return enrichment.with_timing(
                enrichment.with_calendar(self.clean_trips, self.settings)
            )
        return enrichment.with_timing(self.processed_trips)

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return self.inputs.zone_lookup()

    @cached_property
    def boundary_rings(self) -> DataFrame:
        """The toll area's polygon rings, projected into the zones' coordinate system."""
        rings = geojson.feature_rings(self.inputs.boundary_features())
        return rings.withColumn("points", self.inputs.plane().project("points"))

    @cached_property
    def zone_flags(self) -> DataFrame:
        """``pulocationid``, ``crz_overlap_fraction`` and ``is_crz_zone`` for every zone on the map."""
        if self.settings.zone_flags_path is not None:
            return self.spark.read.schema(_FLAGS_SCHEMA).parquet(
                self.settings.zone_flags_path
            )
        return zones.toll_area_flags(
            self.inputs.zone_rings(), self.boundary_rings, self.inputs.plane()
        )

    @cached_property
    def adjacency(self) -> DataFrame:
        """``locationid``, ``neighbor_id`` and ``shared_length`` for each pair of adjacent zones, in both directions."""
        return zones.adjacency(self.inputs.zone_rings())

    @cached_property
    def weather(self) -> DataFrame:
        """Hourly weather readings from all valid responses. Overlapping responses are not deduplicated."""
        if self.settings.weather_path is not None:
            return weather.read_table(self.spark, self.settings.weather_path)
        return weather.hourly_readings(self.inputs.weather_responses())

    @cached_property
    def hours(self) -> DataFrame:
        """One row per hour of the study window, with calendar, holiday and weather attributes."""
        return context.hourly_context(
            self.weather, self.inputs.holidays(), self.settings
        )

    def volumes(self, *keys: str | Column) -> DataFrame:
        """Aggregate trip counts and additive measures by ``keys``."""
        return volumes.aggregate_trips(self.trips, *keys)

    def stored(self, *columns: str) -> list[str]:
        """Return the pickup zone ``columns`` as extra grouping keys for stored trips, or no keys for raw trips."""
        return [] if self.settings.trips_path is None else list(columns)

    def named_volumes(self, *keys: str) -> DataFrame:
        """Aggregate volumes by pickup zone and ``keys``, including the zone's borough and name."""
        return self.with_zone_names(
            self.volumes("pulocationid", *keys, *self.stored(*ZONE_NAME_COLUMNS))
        )

    def flagged_volumes(self, *keys: str) -> DataFrame:
        """Aggregate volumes by pickup zone and ``keys``, including ``pickup_is_crz_zone``."""
        return self.with_toll_flag(
            self.volumes("pulocationid", *keys, *self.stored("pickup_is_crz_zone"))
        )

    def with_zone_names(self, df: DataFrame) -> DataFrame:
        """Add the pickup zone's borough and name, unless those columns already exist."""
        if set(ZONE_NAME_COLUMNS) <= set(df.columns):
            return df
        return enrichment.with_zone_names(df, self.zone_lookup, self.settings)

    def with_toll_flag(self, df: DataFrame, trip_end: str = "pickup") -> DataFrame:
        """Add the toll-area flag for the pickup or dropoff zone, unless the column already exists."""
        if f"{trip_end}_is_crz_zone" in df.columns:
            return df
        return enrichment.with_toll_flag(df, self.zone_flags, self.settings, trip_end)

    def with_both_toll_flags(self, df: DataFrame) -> DataFrame:
        """Add the pickup and dropoff toll-area flags. Both joins reuse the same broadcast."""
        return self.with_toll_flag(self.with_toll_flag(df), "dropoff")

    def process_for_writing(self, raw_trips: DataFrame, *extra_cols: str) -> DataFrame:
        """Clean, rebalance and enrich ``raw_trips`` for a write partitioned by pickup month.

        Late-arriving rows are spread across all input files, so without a shuffle every task would write small files to
        many partitions. Rebalancing co-locates each month's rows and splits large months across tasks. It runs before
        enrichment to avoid shuffling the derived columns.
        """
        clean_trips = cleaning.filter_clean(raw_trips, self.settings)
        by_month = clean_trips.withColumn(
            "month", expr(f"trunc(date({PICKUP}), 'MM')")
        ).hint("rebalance", "month")
        return enrichment.enrich_clean_trips(
            by_month, self.zone_lookup, self.zone_flags, self.settings, *extra_cols
        )
