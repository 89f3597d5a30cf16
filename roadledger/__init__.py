"""Spark jobs that turn police road-crash records into reports, audits, models and live totals."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python task functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
