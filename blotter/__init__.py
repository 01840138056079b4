"""Incident severity analytics on Spark: clean, train, evaluate, score and report."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
