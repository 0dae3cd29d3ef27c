"""Data profiling, modelling and marketing-mix analytics as PySpark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few numpy helpers used in tasks run without this package being installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
