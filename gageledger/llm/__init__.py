"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its functions ship with the tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
