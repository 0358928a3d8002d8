"""Preparation of text corpora for training language models.

Nothing else in the library imports this package, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
