"""Preparation of language-model training data: cleaning, duplicates,
mixing, tokens, extraction and scoring of text tables.

Functions that run in Python workers are sent to them by value, so executors
need the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
