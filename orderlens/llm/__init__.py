"""Preparation of text corpora for language-model training, as Spark jobs.

Functions of this package travel to executors by value, so only the submitting process needs it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
