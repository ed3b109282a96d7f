"""Numerical kernels with no built-in Spark equivalent. Each runs within a task on one bounded batch of rows."""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
