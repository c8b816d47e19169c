"""Operators that prepare a text corpus for training language models. Nothing else in footfall depends on them.

Unless documented otherwise, all operators handle edge cases the same way. Null text is treated as empty, and invalid
UTF-8 bytes are decoded as U+FFFD. Texts are never truncated. Empty input produces an empty result. Other columns are
never read and may contain nulls; an input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
