"""Prepare text corpora for language-model training: extract, classify, deduplicate, mix and pack."""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
