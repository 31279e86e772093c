"""Operators that turn raw text and web pages into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors need only the dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
