"""Read monthly Parquet files with schema drift in column names and types as one table.

Neither ``mergeSchema`` nor one explicit schema can read a column that is a long in one file and a double in the next.
Instead, tasks read the footers, and files with the same schema share one scan, so the query plan grows with the number
of schemas, not the number of months. A month may be a single file or a folder of part files with the same schema.
"""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, expr, sort_array, when

from flagfall import storage
from flagfall.frames import literal_table
from flagfall.schemas import TRIP_TYPES, to_ddl, harmonize_schema
from flagfall.sources.footers import footer_of
from flagfall.sources.listing import file_month

# Spark read type for each source type. Spark has no nanosecond timestamps, so those are read as longs.
_SCAN_TYPES = {
    "boolean": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
    "float": "float",
    "double": "double",
    "string": "string",
    "binary": "string",
    "int96": "timestamp_ntz",
    "timestamp[ms]": "timestamp_ntz",
    "timestamp[us]": "timestamp_ntz",
    "timestamp[ns]": "bigint",
}
_TIME_TYPES = ("int96", "timestamp[ms]", "timestamp[us]", "timestamp[ns]")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per folder entry: its ``file_name`` and, for a readable trip file, its columns as ``footer``."""
    return describe_files(spark, folder, storage.list_names(spark, folder))


def describe_files(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Like ``list_folder``, for the given entries. A name may also be a part file: ``<monthly file name>/<part>``."""
    root = storage.uri(spark, folder)
    files = literal_table(
        spark,
        [(name, f"{root}/{quote(name)}") for name in names],
        "file_name string, uri string",
    )
    is_trip_file = file_month("substring_index(file_name, '/', 1)").isNotNull()
    return files.select(
        "file_name", footer_of(when(is_trip_file, col("uri"))).alias("footer")
    )


def extract_trip_file_name(path: str) -> Column:
    """Extract the trip file name from the ``path`` column's parent folder or base name. Null if neither matches."""
    base = f"substring_index({path}, '/', -1)"
    parent = f"substring_index(substring_index({path}, '/', -2), '/', 1)"
    return coalesce(
        *(when(file_month(name).isNotNull(), expr(name)) for name in (parent, base))
    )


def read_months(files: DataFrame, folder: str) -> DataFrame:
    """Read trips from the listed ``files`` into the common schema, adding ``source_file``.

    Raises ``ValueError`` if a file has no footer or has a trip column that cannot be cast safely.
    """
    trips, unreadable = read_months_permissive(files, folder)
    if unreadable:
        errors = (
            f"{name} ({', '.join(columns)})"
            for name, columns in sorted(unreadable.items())
        )
        raise ValueError(f"Cannot read {'; '.join(errors)}")
    return trips


def read_months_permissive(
    files: DataFrame, folder: str
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the trips with unreadable columns set to null, and the names of those columns per file.

    A file without a footer is skipped, and all trip columns are reported as unreadable for it.
    """
    spark = files.sparkSession
    scans = []
    unreadable = {}
    for footer, file_names in (
        files.groupBy("footer").agg(sort_array(collect_list("file_name"))).collect()
    ):
        if footer is None:
            unreadable |= dict.fromkeys(file_names, list(TRIP_TYPES))
            continue
        columns = _trip_columns(footer)
        readable = {
            name: dtype
            for name, dtype in columns.items()
            if _is_castable(dtype, TRIP_TYPES[name.lower()])
        }
        scans.append(_scan(spark, folder, file_names, readable))
        if skipped_columns := [
            name.lower() for name in columns if name not in readable
        ]:
            unreadable |= dict.fromkeys(file_names, skipped_columns)
    if not scans:
        scans = [literal_table(spark, [], f"source_file string, {to_ddl(TRIP_TYPES)}")]
    return reduce(DataFrame.unionByName, scans), unreadable


def _trip_columns(footer: Sequence[Row]) -> dict[str, str]:
    """Return the source name and type of each trip column. Null-typed columns are treated as missing."""
    return {
        name: dtype
        for name, dtype in footer
        if name.lower() in TRIP_TYPES and dtype != "null"
    }


def _is_castable(source_type: str, target_type: str) -> bool:
    """Check if a cast is safe. Strings cast to and from any supported type; timestamp/numeric casts are rejected."""
    if source_type not in _SCAN_TYPES and not source_type.startswith("decimal"):
        return False
    return "string" in (source_type, target_type) or (source_type in _TIME_TYPES) == (
        target_type == "timestamp_ntz"
    )


def _scan(
    spark: SparkSession, folder: str, file_names: list[str], columns: dict[str, str]
) -> DataFrame:
    # The read schema needs at least one column, so use a placeholder if a file has no trip columns.
    schema = to_ddl(
        {name: _SCAN_TYPES.get(dtype, dtype) for name, dtype in columns.items()}
        or {"_absent": "int"}
    )
    df = spark.read.schema(schema).parquet(*(f"{folder}/{name}" for name in file_names))
    derived_columns = {
        name: expr(
            f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * (`{name}` div 1000)"
        )
        for name, dtype in columns.items()
        if dtype == "timestamp[ns]"
    }
    # Avoid a regex on the path: this is evaluated per row, so it would cost more than the scan itself.
    base_name = col("_metadata.file_name")
    parent_name = expr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    derived_columns["source_file"] = when(
        base_name.isin(file_names), base_name
    ).otherwise(parent_name)
    return harmonize_schema(df.withColumns(derived_columns), "source_file")
