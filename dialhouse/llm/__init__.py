"""Text corpus preparation for language model training: filtering, deduplication, search and tokenization.

*Documents* are rows with an integer ``doc_id`` and a ``text`` column. Both are nullable, ids need not be unique,
and extra columns are allowed. An operator that adds a column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
