"""Bike-share warehouse jobs for Spark: trips, station feeds and weather from landing to marts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers used in Python tasks are serialized with the task and the
# package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
