"""Text preprocessing for LLM training: filtering, deduplication, scoring, mixing and packing.

Text operators take a DataFrame with ``doc_id`` and ``text``; vector operators take ``vec_id`` and
``embedding``. Reports return only their documented columns, and filters preserve the input
columns, so extra input columns may have any name. ``queries`` runs the operators on a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
