"""The five data quality rules used to filter trip records.

A rule evaluates to true when violated and to null when a value it tests is missing. A trip is clean only if every rule
is false, so a null zone, fare, distance or timestamp drops the trip without counting as a violation. Zeros, NaN,
outliers and duplicate rows all pass.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flagfall.functions.clock import midnight_literal
from flagfall.schemas import DROPOFF, PICKUP
from flagfall.settings import Settings

log = logging.getLogger(__name__)


def cleaning_rules(settings: Settings) -> dict[str, str]:
    """Map each rule name to a SQL predicate that is true when a trip violates the rule."""
    zone_range = f"BETWEEN 1 AND {settings.last_zone}"
    return {
        "invalid_zone": f"pulocationid NOT {zone_range} OR dolocationid NOT {zone_range}",
        # Parquet statistics ignore NaN, so a bare comparison would let the scan skip row groups that contain NaN.
        "negative_fare": "fare_amount < 0 AND NOT isnan(fare_amount)",
        "negative_distance": "trip_distance < 0 AND NOT isnan(trip_distance)",
        "dropoff_before_pickup": f"{DROPOFF} < {PICKUP}",
        "bad_timestamp": f"{PICKUP} < {midnight_literal(settings.start)} OR {PICKUP} >= {midnight_literal(settings.end)}",
    }


def is_clean(settings: Settings) -> Column:
    """Return a non-null boolean column that is true when the trip passes every rule."""
    return expr(f"{_violates_any_rule(settings)} IS FALSE")


def filter_clean(trips: DataFrame, settings: Settings) -> DataFrame:
    """Return the trips that pass every rule. Zone and pickup time predicates are pushed down to the Parquet scan."""
    return trips.filter(f"NOT {_violates_any_rule(settings)}")


def filter_rejected(trips: DataFrame, settings: Settings) -> DataFrame:
    """Return the trips that ``filter_clean`` drops, with one violation flag per rule."""
    flags = [
        f"({condition}) AS {name}"
        for name, condition in cleaning_rules(settings).items()
    ]
    return trips.filter(~is_clean(settings)).selectExpr("*", *flags)


def outcome_counts(settings: Settings) -> list[Column]:
    """Return aggregates that count trips per violated rule and per outcome: ``any_rule + undecided + kept = total``."""
    any_violation = _violates_any_rule(settings)
    outcomes = cleaning_rules(settings) | {
        "any_rule": any_violation,
        "undecided": f"{any_violation} IS NULL",
        "kept": f"NOT {any_violation}",
        "total": "true",
    }
    return [
        expr(f"count_if({condition}) AS {name}") for name, condition in outcomes.items()
    ]


def log_outcomes(counts: Mapping[str, int]) -> None:
    """Log the result of ``outcome_counts``."""
    log.info("%d trips before cleaning, %d after", counts["total"], counts["kept"])
    for name, count in counts.items():
        if name not in ("total", "kept"):
            log.info(
                "  %s: %d (%.3f%%)", name, count, 100 * count / max(counts["total"], 1)
            )


def _violates_any_rule(settings: Settings) -> str:
    return f"({' OR '.join(cleaning_rules(settings).values())})"
