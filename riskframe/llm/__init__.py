"""Operators that turn a documents table into training data for language models.

A documents table has a bigint ``doc_id`` and a ``text`` column. Operators that add columns overwrite input
columns with the same names and leave the rest unchanged. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
