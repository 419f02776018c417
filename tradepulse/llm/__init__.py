"""Preparing text corpora for language-model training: filtering, deduplication, formatting, mixing.

Functions that run inside tasks are sent along with them, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
