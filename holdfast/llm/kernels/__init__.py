"""Kernels that run inside Spark tasks, on a single text or a bounded portion of the corpus.

They are pickled by value and shipped with the task, so executors need the third-party libraries but
not this package. To preserve this, kernels must not import Holdfast modules other than kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
