"""Text corpus preprocessing for LLM training: filtering, deduplication, redaction, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Spark handles partitioning and shuffling. Each task
processes text in blocks of a few megabytes, so memory use scales with the longest document, not the corpus size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
