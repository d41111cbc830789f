"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and read no other columns unless
documented. Additional columns can therefore have any name, including the names of output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
