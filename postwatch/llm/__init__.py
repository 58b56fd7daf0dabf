"""Operators that prepare text corpora, web pages and embeddings for model training."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
