"""Parse and deduplicate zone lookup CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    get,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Maps each lookup column to its header in the source CSV.
_HEADERS = {"locationid": "LocationID", "borough": "Borough", "zone_name": "Zone"}

# A field may start with a quoted section, which can contain commas, line breaks and escaped (doubled) quotes.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def parse_lookup_records(files: DataFrame) -> DataFrame:
    """Parse the ``.csv`` files in ``files`` (``file_name``, ``file_bytes``) into one typed row per record.

    Each file is parsed using its own header, since Spark's CSV reader would apply one column order to all of them.
    Empty fields and non-integer ids become null.
    """
    text = regexp_replace(
        make_valid_utf8(col("file_bytes").cast("string")), r"\A\uFEFF", ""
    )
    csv_files = files.filter("endswith(file_name, '.csv')").select(
        "file_name", regexp_extract_all(text, lit(_RECORD_PATTERN), 0).alias("records")
    )
    records = (
        csv_files.withColumn("header", _fields(get("records", 0)))
        .selectExpr(
            "file_name", "header", "explode(slice(records, 2, size(records))) AS record"
        )
        .withColumn("fields", _fields(col("record")))
    )
    parsed = records.select(
        "file_name",
        *(_field_by_header(header).alias(name) for name, header in _HEADERS.items()),
    )
    return parsed.withColumn("locationid", expr("try_cast(locationid AS bigint)"))


def flag_duplicate_ids(records: DataFrame) -> DataFrame:
    """Add ``id_repeated`` to flag ids duplicated within a file, which would fan out trips in a join."""
    duplicate_flags = records.groupBy("file_name", "locationid").agg(
        expr("count(*) > 1 AS id_repeated")
    )
    flagged = records.join(duplicate_flags, ["file_name", "locationid"], "left")
    return flagged.fillna({"id_repeated": False})


def deduplicate_lookup(records: DataFrame) -> DataFrame:
    """Return one row per zone id. Exact duplicates are dropped; conflicting records for an id fail the query."""
    distinct_records = (
        records.filter("locationid IS NOT NULL").select(*_HEADERS).distinct()
    )
    conflict_error = "raise_error(concat('The zone lookup has conflicting records for id ', locationid))"
    zone = expr(
        f"IF(count(*) = 1, first(struct(borough, zone_name)), {conflict_error}) AS zone"
    )
    return (
        distinct_records.groupBy("locationid").agg(zone).select("locationid", "zone.*")
    )


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1),
        unquote,
    )


def _field_by_header(header: str) -> Column:
    return nullif(
        get("fields", array_position("header", header).cast("int") - 1), lit("")
    )
