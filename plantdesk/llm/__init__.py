"""Operators that prepare text for training language models. Nothing else depends on them.

The package is pickled by value, so executors only need its third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
