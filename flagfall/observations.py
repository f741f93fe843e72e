"""Read observed metrics, which Spark aggregates during another action without an extra scan."""

from contextlib import suppress
from threading import Thread
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation

_TIMEOUT_SECONDS = 60


def observed(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict if they are unavailable within the timeout.

    Metrics are delivered as a listener event, which Spark drops if the listener queue overflows.
    """
    metrics = {}

    def fetch_metrics() -> None:
        # Spark prunes empty stages from the plan, and then fails when asked for the metrics observed in them.
        with suppress(Py4JJavaError):
            metrics.update(observation.get)

    thread = Thread(target=fetch_metrics, daemon=True)
    thread.start()
    thread.join(_TIMEOUT_SECONDS)
    return metrics
