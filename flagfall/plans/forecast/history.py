"""Input data for the forecast models: zone-hour trip aggregates and hourly calendar and weather features."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hour

from flagfall import storage
from flagfall.dataset import Dataset
from flagfall.functions.clock import first_hour, is_weekend
from flagfall.functions.numeric import finite_or_null
from flagfall.operators.context import HEAVY_RAIN_MM, join_hours
from flagfall.operators.grids import expand_by_values, zone_ids
from flagfall.settings import Settings
from flagfall.sources.weather import MEASURES

WEEK_HOURS = 168
DAY_PARTS = 48

# Maximum lookback of any lag feature.
LOOKBACK_HOURS = 4 * WEEK_HOURS

# Calendar and weather features shared by both models, as SQL expressions over ``History.hours``.
CONTEXT_TERMS = (
    "is_holiday",
    "is_holiday AND NOT is_weekend AND hour_of_day BETWEEN 6 AND 9",
    "is_holiday AND hour_of_day < 6",
    "post_congestion_pricing",
    "sin(2 * pi() * dayofyear(hr) / 365.25)",
    "cos(2 * pi() * dayofyear(hr) / 365.25)",
    "(precipitation > 0) IS TRUE",
    f"(precipitation >= {HEAVY_RAIN_MM}) IS TRUE",
    "(snowfall > 0) IS TRUE",
    "coalesce(tanh((temperature_2m - 12) / 20), 0)",
)


def day_part(timestamp_col: str) -> Column:
    """Map a timestamp column to ``day_part``: its hour on a weekday (0 to 23) or a weekend day (24 to 47)."""
    return (24 * is_weekend(timestamp_col).cast("int") + hour(timestamp_col)).alias(
        "day_part"
    )


@dataclass(frozen=True)
class History:
    """Forecast inputs, built from a single scan of the trips. The settings bound the size of both tables.

    Attributes:
        cells: Zone-hour aggregates with ``pulocationid``, ``hour_no``, ``trips`` and ``mean_fare``.
        hours: Every hour of the window with its calendar and weather, ``week_hour`` (0 to 167) and ``day_part``.
    """

    cells: DataFrame
    hours: DataFrame
    settings: Settings

    def before(self, cutoff: date) -> "History":
        """Return the training split: all history before ``cutoff``."""
        if cutoff <= self.settings.start:
            raise ValueError(
                f"The study window leaves nothing to train on before {cutoff}"
            )
        predicate = f"hour_no < {first_hour(cutoff)}"
        return History(
            self.cells.filter(predicate),
            self.hours.filter(predicate),
            replace(self.settings, end=cutoff),
        )

    def leading_up_to(self, start_date: date) -> "History":
        """Return the history from ``start_date`` onwards, plus the lookback period needed for lag features."""
        predicate = f"hour_no >= {first_hour(start_date) - LOOKBACK_HOURS}"
        return replace(
            self, cells=self.cells.filter(predicate), hours=self.hours.filter(predicate)
        )

    def with_empty_cells(self, start_hour: int) -> "History":
        """Return a copy with missing zone-hours from ``start_hour`` onwards filled with zero trips."""
        hours = range(
            max(start_hour, first_hour(self.settings.start)),
            first_hour(self.settings.end),
        )
        grid = expand_by_values(
            zone_ids(self.cells.sparkSession, self.settings), "hour_no", hours
        )
        return replace(
            self,
            cells=self.cells.join(grid, ["pulocationid", "hour_no"], "full").fillna(
                {"trips": 0}
            ),
        )

    def cells_in_context(self) -> DataFrame:
        return join_hours(self.cells, self.hours, self.settings)


@contextmanager
def stored_history(
    data: Dataset, volumes: DataFrame | None = None
) -> Iterator[History]:
    """Yield a history backed by scratch tables scoped to the ``with`` block, reusing zone-hour ``volumes`` if given."""
    volumes = data.volumes("pulocationid", "hour_no") if volumes is None else volumes
    cells = volumes.selectExpr(
        "pulocationid", "hour_no", "trips", "fares / trips AS mean_fare"
    )
    hours = data.hours.withColumns(
        {name: finite_or_null(name) for name in MEASURES}
    ).select(
        "*",
        expr("24 * (pickup_weekday - 1) + hour_of_day AS week_hour"),
        day_part("hr"),
    )
    with storage.scratch_tables(data.spark) as save:
        yield History(
            *storage.run_concurrently(
                data.spark, partial(save, cells), partial(save, hours)
            ),
            data.settings,
        )
