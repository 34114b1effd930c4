"""Film-rating reports and company-news scoring, written as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers used in tasks by value, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
