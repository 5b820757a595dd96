"""Ebbline: customer revenue analytics on Spark, for businesses whose customers buy irregularly."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors don't need ebbline installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
