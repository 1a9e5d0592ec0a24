"""Preparing text corpora for training language models.

Each module holds one operator with a general interface (DataFrames in and
out) and a ``*_report`` job that applies it to the stored tables. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job; executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
