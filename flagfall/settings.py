"""Settings shared by all jobs."""

from dataclasses import dataclass
from datetime import date


def add_months(start: date, num_months: int) -> date:
    """Return the first day of the month ``num_months`` months after ``start``."""
    year, month_index = divmod(start.year * 12 + start.month - 1 + num_months, 12)
    return date(year, month_index + 1, 1)


def months_between(start: date, end: date) -> int:
    """Return the number of month boundaries between two dates."""
    return (end.year - start.year) * 12 + end.month - start.month


@dataclass(frozen=True)
class Settings:
    """Study parameters and optional paths to precomputed tables.

    The study window and zone range also bound the size of every aggregate: regardless of trip volume, a table at
    zone-hour grain has at most ``last_zone * hours`` rows. Joins and window functions across the library rely on this.

    Attributes:
        start: Start of the study window (inclusive). Must be the first day of a month.
        end: End of the study window (exclusive). Must be the first day of a month.
        toll_start: Date the toll takes effect, at local midnight.
        toll_borough: Borough that contains the toll area.
        time_zone: Time zone of the taxi meter and weather timestamps.
        last_zone: Highest real zone ID, counting from 1. The next two IDs mean "unknown" and "out of town".
        trips_path: Path to a processed trip table for analyses and checks. If unset, they start from raw trips.
            Its boroughs, zone names and pickup flags are trusted as stored.
        zone_flags_path: Path to zone flags saved by a build. If unset, they are recomputed from the zone map.
        weather_path: Path to a stored weather table. If unset, the saved API responses are parsed again.
    """

    start: date = date(2023, 1, 1)
    end: date = date(2026, 6, 1)
    toll_start: date = date(2025, 1, 5)
    toll_borough: str = "Manhattan"
    time_zone: str = "America/New_York"
    last_zone: int = 263
    trips_path: str | None = None
    zone_flags_path: str | None = None
    weather_path: str | None = None

    def __post_init__(self) -> None:
        if self.start.day != 1 or self.end.day != 1 or self.start >= self.end:
            raise ValueError(
                f"The study window must be one or more whole months, not [{self.start}, {self.end})"
            )

    @property
    def months(self) -> int:
        return months_between(self.start, self.end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def hours(self) -> int:
        return 24 * self.days

    @property
    def days_before_toll(self) -> int:
        return min(max((self.toll_start - self.start).days, 0), self.days)

    @property
    def days_after_toll(self) -> int:
        return self.days - self.days_before_toll

    @property
    def last_month(self) -> date:
        """First day of the window's last month, which the forecasts hold out for scoring."""
        return add_months(self.end, -1)


DEFAULTS = Settings()
