"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, it
preserves all input rows (including duplicates) and columns, and a result column replaces an input
column of the same name. Null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
