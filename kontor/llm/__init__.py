"""Preparation of language-model training data: deduplication, filtering, mixing, packing and formatting.

Every module holds one operation on DataFrames of documents, vectors or conversations, with the job that applies
it to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
