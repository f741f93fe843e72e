"""Incrementally add and replace monthly files in the processed table, without a full rebuild.

A file's late-arriving rows can span many older months. To avoid rewriting those months, each month is subpartitioned
by source file. Loading a file overwrites only its own partitions, which makes every load idempotent. A ledger records
the stored edition (version) of each file. It is written last, so after an interruption the next run reloads the
unrecorded files and overwrites any partial output. Only one writer per table is supported at a time.

Changes are detected from file listings, so a run reads only new or changed files. When the date window is extended, a
sync also backfills from stored files that, according to the ledger, have trips in the added months.
"""

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, make_date, max_by, struct

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.frames import literal_table
from flagfall.functions.clock import midnight_literal
from flagfall.observations import observed
from flagfall.operators.cleaning import filter_clean
from flagfall.schemas import (
    LINEAGE_TYPES,
    MONTH_COLUMNS,
    PICKUP,
    PROCESSED_TYPES,
    to_ddl,
)
from flagfall.settings import DEFAULTS, Settings, add_months
from flagfall.sources.inputs import DownloadFolder, TableFolder
from flagfall.sources.listing import select_study_files
from flagfall.sources.monthly_files import extract_trip_file_name

log = logging.getLogger(__name__)

_LOAD_SCHEMA = "source_file string, edition int, window_end date, fingerprint bigint, complete_until date"
_SEEN_FILES_SCHEMA = "path string, window_end date"
_PARTITION_COLUMNS = (*MONTH_COLUMNS, "file_key")

# How far past the window end a sync scans for a file's later trips. The file is reread once the window exceeds this.
_LOOKAHEAD_MONTHS = 120


class Load(NamedTuple):
    """Ledger entry for a stored file: its edition, the window end used to clean it, and its fingerprint if synced.

    If ``complete_until`` is set, the file has no clean trips between the window end and that date.
    """

    edition: int
    window_end: date
    fingerprint: int | None = None
    complete_until: date | None = None

    def covers(self, end: date) -> bool:
        """Return whether all of the file's clean trips before ``end`` are known to be stored."""
        return end <= (self.complete_until or self.window_end)

    def with_end(self, end: date) -> "Load":
        """Return a copy with a new window end. An earlier end drops stored trips, so it resets ``complete_until``."""
        return self._replace(
            window_end=end,
            complete_until=self.complete_until if end >= self.window_end else None,
        )


class IncrementalTrips:
    """Manages the processed table ``trips_by_file`` and its ``file_ledger`` in one folder.

    Each trip has the processed columns plus lineage columns: its ``source_file``, the file's ``edition`` and the
    ``run_no`` of the load that wrote it. ``data`` supplies the zone tables and settings. When the date window is
    extended, the added months are backfilled from the stored files, so the table still matches a full rebuild.
    """

    def __init__(self, data: Dataset, folder: str):
        self._data = data
        self._spark = data.spark
        self._folder = folder
        self.path = f"{folder}/trips_by_file"
        self._ledger_path = f"{folder}/file_ledger"

    def read(self) -> DataFrame:
        return storage.read_or_empty(
            self._spark, self.path, to_ddl(PROCESSED_TYPES | LINEAGE_TYPES)
        )

    def ledger(self) -> DataFrame:
        """Read the ledger, which has one row per load of each file."""
        return storage.read_or_empty(
            self._spark, self._ledger_path, f"{_LOAD_SCHEMA}, run_no int"
        )

    def append(self, raw_trips: DataFrame) -> None:
        """Load the source files in ``raw_trips`` as edition 1, skipping those already loaded."""
        self.merge(raw_trips.withColumn("edition", lit(1)))

    def merge(self, raw_trips: DataFrame) -> None:
        """Upsert the latest ``edition`` of each incoming file, unless the same or a newer one is already stored."""
        latest_editions, stored = storage.run_concurrently(
            self._spark,
            raw_trips.groupBy("source_file").agg(F.max("edition")).collect,
            self._stored,
        )
        loads = {
            name: Load(edition, self._data.settings.end)
            for name, edition in latest_editions
        }
        pending = {
            name: load
            for name, load in loads.items()
            if name not in stored or load[:2] > stored[name][:2]
        }
        self._write(raw_trips, pending, stored)
        if reissued := {
            name: load for name, load in pending.items() if load.edition > 1
        }:
            self._empty_outdated(
                _file_partition_filter(reissued) & ~_matches_edition(reissued)
            )
        self._record(pending)

    def take_unseen(
        self, part_files: DataFrame, load_fn: Callable[[list[str]], None]
    ) -> None:
        """Call ``load_fn`` with the paths in ``part_files`` that no completed run has seen for the current window."""
        checkpoint_path = f"{self._folder}/seen_parts"
        end = self._data.settings.end
        seen_files = storage.read_or_empty(
            self._spark, checkpoint_path, _SEEN_FILES_SCHEMA
        ).filter(col("window_end") >= end)
        if new_paths := [
            row.path
            for row in part_files.join(seen_files, "path", "anti")
            .select("path")
            .collect()
        ]:
            load_fn(new_paths)
            new_entries = literal_table(
                self._spark, [(path, end) for path in new_paths], _SEEN_FILES_SCHEMA
            )
            new_entries.write.parquet(checkpoint_path, "append")
        else:
            log.info("Nothing new has arrived")

    def sync(
        self, fingerprints: Mapping[str, int], read_fn: Callable[[list[str]], DataFrame]
    ) -> None:
        """Sync the table to exactly the files in ``fingerprints``. ``read_fn`` reads their raw trips by file name."""
        stored = self._stored()
        end = self._data.settings.end
        # Each attempt gets its own edition, so partial output from an interrupted run is never treated as current.
        attempt = (
            len(storage.list_names(self._spark, f"{self._folder}/sync_attempts")) + 1
        )
        edition = max((load.edition for load in stored.values()), default=0) + attempt
        loads = {
            name: Load(edition, end, fingerprints.get(name))
            for name in fingerprints.keys() | stored.keys()
        }
        unchanged = {
            name
            for name, load in stored.items()
            if load.fingerprint == fingerprints.get(name)
        }
        loads |= {name: stored[name].with_end(end) for name in unchanged}
        pending = {
            name: load for name, load in loads.items() if load != stored.get(name)
        }
        fully_loaded = {name for name in unchanged if stored[name].covers(end)}
        # Only files that have partitions before the write can have stale partitions after it.
        had_partitions = col("file_key").isin(self._file_keys())
        if to_load := {
            name: loads[name] for name in fingerprints.keys() - fully_loaded
        }:
            storage.mark(self._spark, f"{self._folder}/sync_attempts/{attempt}")
            pending |= self._write_looking_ahead(
                read_fn(list(to_load)), to_load, stored
            )
        current = {name: loads[name] for name in fingerprints}
        beyond_window = make_date("pickup_year", "pickup_month", lit(1)) >= end
        superseded = ~_file_partition_filter(
            unchanged & current.keys()
        ) & ~_matches_edition(current)
        self._empty_outdated(had_partitions & (beyond_window | superseded))
        if pending:
            self._record(pending)

    def _stored(self) -> dict[str, Load]:
        """Return the latest load of each file. There is about one file per month, so this is safe to collect."""
        latest_loads = (
            self.ledger()
            .groupBy("source_file")
            .agg(max_by(struct(*Load._fields), "run_no"))
        )
        return {name: Load(*load) for name, load in latest_loads.collect()}

    def _file_keys(self) -> set[str]:
        """Return the file keys that have partitions, including any left unrecorded by an interrupted run."""
        partition_dirs = storage.list_names(
            self._spark, self.path, "/".join(f"{name}=*" for name in _PARTITION_COLUMNS)
        )
        return {
            partition_dir.removeprefix("file_key=") for partition_dir in partition_dirs
        }

    def _write_looking_ahead(
        self,
        raw_trips: DataFrame,
        pending: Mapping[str, Load],
        stored: Mapping[str, Load],
    ) -> dict[str, Load]:
        """Write the pending files and return their loads, with ``complete_until`` computed in the same scan."""
        settings = self._data.settings
        observation = Observation()
        horizon = add_months(settings.end, _LOOKAHEAD_MONTHS)
        file_and_month = f"struct(source_file, trunc(date({PICKUP}), 'MM'))"
        later_months = expr(
            f"collect_set(IF({PICKUP} >= {midnight_literal(settings.end)}, {file_and_month}, NULL)) AS ahead"
        )
        clean_trips = filter_clean(raw_trips, replace(settings, end=horizon)).observe(
            observation, later_months
        )
        self._write(
            clean_trips.withColumn("edition", _lookup_edition(pending)), pending, stored
        )
        complete_until = {}
        if metrics := observed(observation):
            complete_until = dict.fromkeys(pending, horizon)
            for name, month in metrics["ahead"]:
                complete_until[name] = min(month, complete_until.get(name, horizon))
        return {
            name: load._replace(complete_until=complete_until.get(name))
            for name, load in pending.items()
        }

    def _write(
        self,
        incoming_trips: DataFrame,
        pending: Mapping[str, Load],
        stored: Mapping[str, Load],
    ) -> None:
        """Write the pending editions. For an edition already stored, write only the months added to the window."""
        predicate, file_groups = lit(False), {}
        for name, load in pending.items():
            is_stored = name in stored and stored[name].edition == load.edition
            start_date = (
                stored[name].window_end if is_stored else self._data.settings.start
            )
            file_groups.setdefault((load.edition, start_date), []).append(name)
        # Simple comparisons allow predicate pushdown, so Parquet skips the row groups of other files and months.
        for (edition, start_date), names in file_groups.items():
            edition_filter = col("source_file").isin(names) & (
                col("edition") == edition
            )
            predicate |= edition_filter & expr(
                f"{PICKUP} >= {midnight_literal(start_date)}"
            )
        if pending:
            trips = self._data.process_for_writing(
                incoming_trips.filter(predicate), "source_file", "edition"
            )
            with_lineage = trips.selectExpr(
                "*", f"{self._next_run()} AS run_no", "md5(source_file) AS file_key"
            )
            storage.replace_partitions(with_lineage, self.path, _PARTITION_COLUMNS)

    def _empty_outdated(self, is_outdated: Column) -> None:
        """Truncate partitions with outdated rows. A dynamic overwrite only replaces partitions that get new rows."""
        table = self.read()
        empty_df = table.drop(*_PARTITION_COLUMNS).limit(0)
        partitions = (
            table.filter(is_outdated).select(*_PARTITION_COLUMNS).distinct().collect()
        )
        partition_dirs = (
            "/".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in partitions
        )
        writes = [
            partial(storage.replace_table, empty_df, f"{self.path}/{partition_dir}")
            for partition_dir in partition_dirs
        ]
        storage.run_concurrently(self._spark, *writes)

    def _record(self, loads: Mapping[str, Load]) -> None:
        run_no = self._next_run()
        entries = [(name, *load) for name, load in loads.items()]
        storage.replace_table(
            literal_table(self._spark, entries, _LOAD_SCHEMA),
            f"{self._ledger_path}/run_no={run_no}",
        )
        log.info("Run %d loaded %d files", run_no, len(loads))

    def _next_run(self) -> int:
        return len(storage.list_names(self._spark, self._ledger_path, "run_no=*")) + 1


def append_new_months(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Append new files to the incremental table and summarize the additions by run and month."""
    data = Dataset(spark, data_dir, settings)
    return additions_by_run(_append_new_files(data, out_dir).read())


def additions_by_run(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, source file count and revenue by pickup month and run."""
    return trips.groupBy(*MONTH_COLUMNS, "run_no").agg(
        expr("count(*) AS trips"),
        expr("count(DISTINCT file_key) AS source_files"),
        expr("round(sum(total_amount), 2) AS revenue"),
    )


def replace_reissued_files(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the table of corrected editions into the incremental table and summarize it by file and month.

    Missing files are appended first, so the job also works on an empty table.
    """
    table = _append_new_files(
        Dataset(spark, data_dir, settings).materialize_zone_flags(), out_dir
    )
    source = TableFolder(spark, data_dir)
    table.take_unseen(
        source.reissued_parts(), lambda paths: table.merge(source.reissued_trips(paths))
    )
    return _aggregate_trips_and_revenue(
        table.read(), "source_file", *MONTH_COLUMNS, "edition"
    )


def sync_monthly_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    zones_dir: str | None = None,
) -> DataFrame:
    """Sync the incremental table to match a full rebuild from a folder of monthly files, and return monthly totals.

    New, overwritten and removed files are detected by size and modification time. As in a rebuild, the window ends
    with the latest file. Set ``zones_dir`` if the zone inputs are not stored alongside the monthly files.
    """
    source = DownloadFolder(spark, data_dir)
    fingerprints = storage.materialize(
        source.trip_parts()
        .groupBy(extract_trip_file_name("path").alias("file_name"))
        .agg(
            expr(
                "bit_xor(xxhash64(substring_index(path, '/', -1), length, modificationTime)) AS fingerprint"
            )
        )
    )
    study_files = select_study_files(fingerprints, settings)
    zone_data = Dataset(spark, zones_dir or data_dir, study_files.settings)
    table = IncrementalTrips(zone_data, storage.output_folder(spark, out_dir))
    table.sync(
        dict(fingerprints.filter(col("file_name").isin(study_files.names)).collect()),
        source.raw_trips,
    )
    return _aggregate_trips_and_revenue(table.read(), *MONTH_COLUMNS)


def _append_new_files(data: Dataset, out_dir: str | None) -> IncrementalTrips:
    table = IncrementalTrips(data, storage.output_folder(data.spark, out_dir))
    table.take_unseen(
        data.inputs.trip_parts(),
        lambda paths: table.append(data.inputs.trips_in_parts(paths)),
    )
    return table


def _aggregate_trips_and_revenue(trips: DataFrame, *group_keys: str) -> DataFrame:
    return trips.groupBy(*group_keys).agg(
        expr("count(*) AS trips"), expr("round(sum(total_amount), 2) AS revenue")
    )


def _file_partition_filter(names: Collection[str]) -> Column:
    """Build a filter for the named files that uses only ``file_key``, allowing partition pruning."""
    return col("file_key").isin(
        [
            hashlib.md5(name.encode(), usedforsecurity=False).hexdigest()
            for name in names
        ]
    )


def _lookup_edition(loads: Mapping[str, Load]) -> Column:
    pairs = (
        lit(value) for name, load in loads.items() for value in (name, load.edition)
    )
    return create_map(*pairs)[col("source_file")]


def _matches_edition(loads: Mapping[str, Load]) -> Column:
    return col("edition").eqNullSafe(_lookup_edition(loads))
