"""Preparation of text corpora for training language models.

Each module holds one operator (DataFrame in, DataFrame out); ``jobs`` applies
them to the tables of a source folder.  Functions of this subpackage that run
inside Spark's Python workers are shipped by value, so executors need Python
with the usual libraries but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
