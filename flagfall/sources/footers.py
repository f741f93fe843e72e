"""Reads the actual schemas of Parquet files from their footers, on the executors.

Type names follow Parquet's physical and logical types. Writer-specific metadata, such as a hint that a string column
was categorical, is ignored.
"""

import json
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_FOOTER_TYPE = pa.list_(
    pa.struct({"column_name": pa.string(), "column_type": pa.string()})
)
_MAGIC = b"PAR1"
_TIME_UNITS = {"milliseconds": "ms", "microseconds": "us", "nanoseconds": "ns"}


def footer_of(uri: Column) -> Column:
    """Return an array of ``column_name`` and ``column_type`` structs for the file at a percent-encoded URI.

    For a directory, the first part file is read. The result is null for a null URI or a non-Parquet file. Storage
    errors fail the job.
    """

    @arrow_udf(from_arrow_type(_FOOTER_TYPE))
    def read_footers(uris: pa.Array) -> pa.Array:
        return pa.array(
            [uri and _read_footer_columns(uri) for uri in uris.to_pylist()],
            _FOOTER_TYPE,
        )

    return read_footers(uri)


def _read_footer_columns(uri: str) -> list[tuple[str, str]] | None:
    footer = _read_footer_bytes(uri)
    try:
        schema = pq.read_metadata(pa.BufferReader(footer)).schema
    except (pa.ArrowInvalid, OSError):
        return None
    columns = (
        (
            (leaf.name, _type_name(leaf))
            if leaf.path == leaf.name
            else (leaf.path.split(".")[0], "nested")
        )
        for leaf in map(schema.column, range(len(schema)))
    )
    return list(dict.fromkeys(columns)) or None


def _read_footer_bytes(uri: str) -> bytes:
    if uri.startswith("file:"):
        file_system = fs.LocalFileSystem()
        path = unquote(uri.removeprefix("file:"))
    else:
        file_system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    if file_system.get_file_info(path).type == fs.FileType.Directory:
        entries = file_system.get_file_info(fs.FileSelector(path))
        part_files = [
            entry.path
            for entry in entries
            if entry.is_file and not entry.base_name.startswith(("_", "."))
        ]
        if not part_files:
            return b""
        path = min(part_files)
    with file_system.open_input_file(path) as file:
        size = file.size()
        trailer = file.read_at(min(8, size), max(size - 8, 0))
        length = int.from_bytes(trailer[:4], "little") + 8
        return (
            _MAGIC + file.read_at(length, size - length)
            if trailer[4:] == _MAGIC and length <= size
            else b""
        )


def _type_name(leaf: pq.ColumnSchema) -> str:
    logical = json.loads(leaf.logical_type.to_json())
    match logical["Type"]:
        case "None":
            return (
                "binary"
                if leaf.physical_type == "BYTE_ARRAY"
                else leaf.physical_type.lower()
            )
        case "Int":
            return f"{'' if logical['isSigned'] else 'u'}int{logical['bitWidth']}"
        case "Timestamp":
            return f"timestamp[{_TIME_UNITS[logical['timeUnit']]}{', tz=UTC' if logical['isAdjustedToUTC'] else ''}]"
        case "Decimal":
            return f"decimal({logical['precision']},{logical['scale']})"
        case other:
            return other.lower()
