"""Wardloom: the classify, review and retrain loop for security records, built on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers used in Python tasks are serialised with the task. Executors
# need NumPy, pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
