"""Operators that prepare text corpora for training language models. The rest of the library does not use them.

Text operators read the columns ``doc_id`` (an integer) and ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
