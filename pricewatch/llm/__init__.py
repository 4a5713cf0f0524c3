"""LLM training data preparation: extraction, filtering, deduplication, packing and storage.

Operators take DataFrames and select only the columns they need, so extra columns never cause name collisions.
Empty input produces empty output. See ``corpus.texts`` for how nulls and duplicate rows are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with the tasks and executors need only the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
