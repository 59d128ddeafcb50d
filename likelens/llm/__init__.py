"""Preparing text corpora for language-model training.

Every module holds one operator over documents, pages or conversations, with a thin
``*_job(spark, data_dir)`` runner that applies it to a whole stored table.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
