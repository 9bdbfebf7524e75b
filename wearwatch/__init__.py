"""Early warning of machine failure from fleet sensor data, built on Spark DataFrames."""

import sys

from pyspark import cloudpickle

# Serialize the few functions used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
