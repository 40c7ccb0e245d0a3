"""Keyed change streams on Spark, and the available-to-promise jobs built on them."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's task code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
