"""Preparing text corpora for language-model training.

Each module holds one operation on DataFrames and the job that applies it to a folder of
tables (``documents.parquet``, ``benchmark.parquet``, ``labels.parquet``, ...).
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
