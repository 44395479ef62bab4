"""Operators that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
binds them to a folder of ``<table>.parquet`` files.  The functions that run in
Python workers are sent there by value, so executors need not have this
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
