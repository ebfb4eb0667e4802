"""Operators that turn a raw text corpus into training data for a language model.

All operators treat null text as empty and always process texts in full. Annotation operators
preserve every row and column, overwriting only columns that share a name with one of their
outputs. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
