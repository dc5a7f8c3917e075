"""Operators that prepare training data for language models. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as an empty string, and other
columns are ignored. Columns added by an operator overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship it with tasks, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
