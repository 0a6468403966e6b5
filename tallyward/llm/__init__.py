"""Text corpus preparation for language model training: filtering, deduplication, decontamination and tokenisation.

The operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
