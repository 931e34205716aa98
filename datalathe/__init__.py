"""Data preparation, statistics, graph analysis and model explanation as PySpark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value so they are serialised with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
