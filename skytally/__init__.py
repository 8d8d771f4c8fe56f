"""Cleaning, time analysis, clustering and classification of geolocated observations on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
