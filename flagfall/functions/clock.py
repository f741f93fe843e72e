"""Wall-clock time arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` all cast a ``timestamp_ntz`` to the session time zone, which
shifts values around DST transitions. Subtracting two ``timestamp_ntz`` values does not, so this module relies on
subtraction. Hours are indexed from 1970-01-01 00:00, always 24 per day, so lags and ranges are plain integers.
"""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_EPOCH = date(1970, 1, 1)


def midnight_literal(day: date) -> str:
    """Return a SQL literal for local midnight at the start of ``day``."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def first_hour(day: date) -> int:
    """Return the index of the first hour of ``day``."""
    return 24 * (day - _EPOCH).days


def hour_number(time_col: str) -> Column:
    """Return the index of the hour containing ``time_col``."""
    return expr(f"({time_col} - {midnight_literal(_EPOCH)}) div INTERVAL 1 HOUR")


def hour_start(hour_col: str = "hour_no") -> Column:
    """Convert an hour index to the local timestamp at the start of that hour."""
    return expr(f"{midnight_literal(_EPOCH)} + INTERVAL 1 HOUR * {hour_col}")


def elapsed_micros(start_col: str, end_col: str) -> Column:
    """Return the wall-clock difference between two columns in microseconds, ignoring DST transitions."""
    return expr(f"({end_col} - {start_col}) div INTERVAL '0.000001' SECOND")


def local_to_utc(time_col: str, time_zone: str, start: date, end: date) -> Column:
    """Convert a local timestamp column to UTC. Nonexistent or ambiguous times use the pre-transition offset.

    ``convert_timezone`` resolves both zones by name for every row, which costs more than reading the row. It is only
    used as a fallback outside [``start``, ``end``); within that range, the offsets are inlined in the expression.
    """
    when_clauses = " ".join(
        f"WHEN {time_col} < TIMESTAMP_NTZ '{period_end}' THEN INTERVAL '{offset.total_seconds():.0f}' SECOND"
        for period_end, offset in _offset_periods(ZoneInfo(time_zone), start, end)
    )
    offset_expr = (
        f"CASE WHEN {time_col} < {midnight_literal(start)} THEN NULL {when_clauses} END"
    )
    return expr(
        f"coalesce({time_col} - {offset_expr}, convert_timezone('{time_zone}', 'UTC', {time_col}))"
    )


def _offset_periods(
    zone: ZoneInfo, start: date, end: date
) -> Iterator[tuple[datetime, timedelta]]:
    """Yield (exclusive local end time, UTC offset) for each constant-offset period between two dates."""
    for ordinal in range(start.toordinal(), end.toordinal()):
        day = datetime.fromordinal(ordinal)
        offset = zone.utcoffset(day)
        if zone.utcoffset(day + timedelta(days=1)) != offset:
            minutes = (day + timedelta(minutes=minute) for minute in range(24 * 60 + 1))
            yield next(
                time for time in minutes if zone.utcoffset(time) != offset
            ), offset
    range_end = datetime.fromordinal(end.toordinal())
    yield range_end, zone.utcoffset(range_end)


def is_weekend(time_col: str) -> Column:
    """Return whether a date or timestamp column falls on a Saturday or Sunday."""
    return expr(f"dayofweek({time_col}) IN (1, 7)")


def months_since(origin: date, time_col: str) -> Column:
    """Return the number of calendar months from ``origin`` to a date or timestamp column, ignoring the day."""
    return expr(
        f"(year({time_col}) - {origin.year}) * 12 + month({time_col}) - {origin.month}"
    )


def year_month(
    year_col: str = "pickup_year", month_col: str = "pickup_month"
) -> Column:
    """Format the year and month as ``YYYY-MM``, aliased to ``year_month``."""
    return expr(f"format_string('%04d-%02d', {year_col}, {month_col}) AS year_month")
