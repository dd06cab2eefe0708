"""baobab: data quality, cleaning, statistics and modelling jobs for Spark.

Functions handed to Spark (vectorised UDFs and per-batch functions) are
pickled by value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
