"""Operators that turn a crawl into training data for language models. See README.md in this folder for an overview."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
