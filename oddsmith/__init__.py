"""Predictive analytics on Spark: features, profiles, models, evaluation and scoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
