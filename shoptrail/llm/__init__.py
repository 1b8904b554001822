"""Operators that prepare a text corpus for training language models.

They take and return DataFrames. Documents have the columns `doc_id` (an integer) and `text`, plus
`lang` or `source` where an operator requires them. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
