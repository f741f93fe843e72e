"""Trip volumes: additive measures aggregated by key.

Nearly every analysis starts here. Partial aggregation runs in the scan tasks, so high-volume zones do not skew the
shuffle, and zone attributes are joined to the few aggregated rows instead of to every trip. Volumes can be rolled up,
so an analysis accepts them at any grain that includes its grouping columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Maps each measure to the trip column it sums.
_SUM_COLUMNS = {
    "revenue": "total_amount",
    "fares": "fare_amount",
    "miles": "trip_distance",
    "minutes": "trip_minutes",
}


def volume_aggregates() -> list[Column]:
    """Return the ``trips``, ``revenue``, ``fares``, ``miles`` and ``minutes`` aggregates. Spark prunes unused ones."""
    return [
        expr("count(*) AS trips"),
        *(expr(f"sum({column}) AS {name}") for name, column in _SUM_COLUMNS.items()),
    ]


def aggregate_trips(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate individual trips into volumes by ``keys``."""
    return trips.groupBy(*keys).agg(*volume_aggregates())


def roll_up_volumes(volumes: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up volumes to the coarser grain given by ``keys``."""
    return volumes.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in ("trips", *_SUM_COLUMNS))
    )
