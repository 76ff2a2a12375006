"""Condition monitoring and remaining-useful-life estimation for engine fleets, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so task closures include its code and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
