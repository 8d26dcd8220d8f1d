"""Operators for preparing text corpora: filtering, deduplication, sampling, search and scoring."""

import sys

from pyspark import cloudpickle

# Tasks receive the functions themselves, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
