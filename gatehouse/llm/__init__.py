"""Operators that prepare text for training language models. Nothing else here depends on them."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
