"""Taxi trip ETL, quality gates, toll impact analysis and forecasting on Apache Spark."""

import logging
import sys

from pyspark import cloudpickle

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Pickle executor-side helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
