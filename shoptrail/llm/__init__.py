"""Operators that prepare text corpora for training language models.

A document table has an integer ``doc_id`` column and a ``text`` column. Operators pass other
columns through, and any column they add overwrites an existing one with the same name. A word is a
sequence of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
