"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, an operator returns one row per input row, with the input columns
followed by its result columns. A result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
