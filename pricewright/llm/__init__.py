"""Operators that turn a raw text corpus into training data for language models.

They filter by quality, deduplicate lines, passages and documents, detect license notices, tokenize
and pack texts, and search embeddings. ``queries`` applies each operator to a directory of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
