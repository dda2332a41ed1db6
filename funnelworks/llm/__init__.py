"""Corpus preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with an integer `doc_id` and a `text` column. All of them treat null text as empty, drop
rows with a null `doc_id`, and are safe from name collisions with other input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
