"""Preparing text corpora for language-model training.

Every module holds one operator over DataFrames of documents, conversations or vectors;
``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so the executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
