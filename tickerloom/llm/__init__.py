"""Corpus preprocessing for language model training: scoring, deduplication, mixing, tokenization and packing.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Reports have a fixed schema and
ignore other columns. Functions that filter or repeat rows preserve every input column, regardless of its name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only its dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
