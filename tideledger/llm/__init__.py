"""Operators that prepare a text corpus for training language models.

This package is independent of the warehouse: it uses a few shared helpers, and nothing else in
the library imports it. ``queries`` applies each operator to a directory of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
