"""Operators that turn a raw text corpus into training data for language models.

Every operator processes texts without truncation and returns empty output for empty input. Each
operator documents how it handles nulls, empty texts, ties, duplicate rows and column name
collisions. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
