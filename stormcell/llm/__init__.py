"""Operators that turn crawled pages and documents into a training corpus for language models.

This subpackage uses the library's shared helpers, and nothing else in the library depends on it.
``jobs`` wires the operators to the input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
