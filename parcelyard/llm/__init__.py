"""Corpus preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

Row-wise operators add columns to their input, overwriting any with the same name. Operators that compare rows read
only the specified columns and return a separate result DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
