"""Text corpus preparation for language-model training.

Operators take DataFrames of documents, with an integer ``doc_id`` and a ``text`` column, and return
DataFrames. They select only the columns they need, so extra columns can't cause name collisions.
``jobs`` applies each operator to a directory of input tables.
"""

from pyspark import cloudpickle

import kerbside

# Pickle the package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(kerbside)
