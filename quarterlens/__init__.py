"""Fundamental equity analytics on Spark: from statement pages and daily bars to stock picks."""

import sys

from pyspark import cloudpickle

from quarterlens.settings import Settings

__all__ = ["Settings"]

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
