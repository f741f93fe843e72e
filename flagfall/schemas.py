"""Column names and types of the trip tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Canonical schema for all monthly files: lowercase source column names, each with the widest type observed.
TRIP_TYPES = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}

# The amounts that should add up to ``total_amount``.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

PROCESSED_TYPES = TRIP_TYPES | {
    "pickup_hour": "int",
    "pickup_weekday": "int",
    "pickup_is_weekend": "boolean",
    f"{PICKUP}_utc": "timestamp_ntz",
    f"{DROPOFF}_utc": "timestamp_ntz",
    "post_congestion_pricing": "boolean",
    "pickup_borough": "string",
    "pickup_zone_name": "string",
    "pickup_is_crz_zone": "boolean",
    "pickup_year": "int",
    "pickup_month": "int",
}

# Lineage columns of the incremental table: source file, file version, load run number and the file's partition key.
LINEAGE_TYPES = {
    "source_file": "string",
    "edition": "int",
    "run_no": "int",
    "file_key": "string",
}

MONTH_COLUMNS = ("pickup_year", "pickup_month")
ZONE_NAME_COLUMNS = ("pickup_borough", "pickup_zone_name")

# Disable dictionary encoding for high-cardinality timestamps, as Parquet would build a dictionary only to discard it.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name, dtype in PROCESSED_TYPES.items()
    if dtype == "timestamp_ntz"
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Return a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def harmonize_schema(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and cast the trip columns to the canonical schema.

    Column names are matched case-insensitively. Missing trip columns are filled with nulls.
    """
    source_columns = {name.lower(): f"`{name}`" for name in df.columns}
    casts = [
        f"CAST({source_columns.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in TRIP_TYPES.items()
    ]
    return df.selectExpr(*passthrough_columns, *casts)
