"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame operator, and ``queries`` applies them to a data directory.
Operators that add columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
