"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and formatting.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and ignore any other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
