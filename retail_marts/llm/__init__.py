"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this package.  Its task functions travel to the
executors by value, so the executors need numpy, pandas and pyarrow but no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
