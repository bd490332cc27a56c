"""Operators that prepare a text corpus for training language models.

Each module implements one operator, which takes and returns DataFrames; ``queries`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules' code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
