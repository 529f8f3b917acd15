"""Turn a corpus of documents into training data for language models.

Operators take DataFrames with `doc_id` and `text` columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
