"""Preparing text corpora for language-model training.

Each module holds one operator: near-duplicate removal, quality models and
rules, sharding, source mixing, packing, chat formatting, token attribution,
language-model scores and exact vector search. Operators take and return
DataFrames; the functions that take ``(spark, data_dir)`` read the tables
``documents``, ``labels``, ``conversations`` and ``embeddings`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside tasks; sending them by value spares
# installing the package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
