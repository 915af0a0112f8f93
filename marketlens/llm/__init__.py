"""Operators that turn raw text into training data for language models.

Inputs are DataFrames with `doc_id` and `text` columns. Unless documented otherwise, null text is
treated as empty, each input row yields one output row, duplicates included, and other columns pass
through. An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
