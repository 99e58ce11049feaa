"""Preparation of text corpora for language-model training.

The functions that run inside Spark tasks are shipped with the task, so
executors need NumPy, PyArrow and the tokenizer libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
