"""Operators that turn crawled text into training data for language models."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to the executors whole, so the package
# needs to be installed on the driver only.
register_pickle_by_value(sys.modules[__name__])
