"""Operators that turn a raw text corpus into training data for language models.

Operators read the ``doc_id`` and ``text`` columns of a DataFrame, plus ``lang`` or ``source`` where
documented. Unless stated otherwise: null text is treated as empty; each input row produces one
output row, including duplicates and rows with a null id; empty input produces empty output; and
extra input columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
