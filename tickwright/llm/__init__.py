"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Operators read only their documented columns, so
additional input columns never cause name conflicts.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
