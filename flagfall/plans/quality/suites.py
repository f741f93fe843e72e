"""The three suites of checks: two that diagnose a raw file, and the gate for the processed table."""

from flagfall.operators import expectations as expect
from flagfall.operators.enrichment import FILL_DEFAULTS
from flagfall.operators.expectations import Check
from flagfall.schemas import DROPOFF, PICKUP, PROCESSED_TYPES
from flagfall.settings import Settings
from flagfall.sources.inputs import FIRST_LAYOUT, LAYOUTS

# The published names that are not all lower case.
_RAW_COLUMN_NAMES = {
    name.lower(): name
    for name in ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")
}

# The footer types that stand for each type of the first layout.
_FOOTER_TYPES = {
    "bigint": ["int64"],
    "double": ["double"],
    "string": ["string"],
    "timestamp_ntz": ["timestamp[us]", "timestamp[ns]"],
}


def schema_checks() -> list[Check]:
    """A raw file has rows, and has the first layout's columns with their spellings and types. It may have more."""
    required = {
        _RAW_COLUMN_NAMES.get(name, name): _FOOTER_TYPES[kind]
        for name, kind in LAYOUTS[FIRST_LAYOUT].items()
    }
    return [
        expect.columns_match(required, exact=False),
        expect.has_rows(),
        *map(expect.column_exists, required),
        *(expect.column_type(name, allowed) for name, allowed in required.items()),
    ]


def validity_checks(settings: Settings) -> list[Check]:
    """A raw file's values are plausible. The ids for "unknown" and "out of town" are allowed here."""
    return _trip_plausibility_checks(settings.last_zone + 2)


def repair_checks(settings: Settings) -> list[Check]:
    """The part of the gate that cleaning and filling are there to satisfy."""
    return [
        *_trip_plausibility_checks(settings.last_zone),
        expect.between("pickup_year", settings.start.year, settings.last_month.year),
        *map(expect.not_null, FILL_DEFAULTS),
    ]


def gate_checks(settings: Settings) -> list[Check]:
    """Everything that the processed table must satisfy."""
    return [
        expect.columns_match(PROCESSED_TYPES, exact=True),
        expect.has_rows(),
        *repair_checks(settings),
        expect.between("pickup_hour", 0, 23),
        expect.between("pickup_weekday", 1, 7),
        expect.between("pickup_month", 1, 12),
        *map(
            expect.not_null,
            ("pickup_borough", "pickup_zone_name", "pickup_is_crz_zone"),
        ),
    ]


def _trip_plausibility_checks(last_zone: int) -> list[Check]:
    return [
        *(
            expect.between(zone, 1, last_zone)
            for zone in ("pulocationid", "dolocationid")
        ),
        *(expect.between(amount, 0) for amount in ("fare_amount", "trip_distance")),
        expect.pair_order(DROPOFF, PICKUP),
    ]
