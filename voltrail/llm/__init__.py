"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text``
column. Null text is treated as empty, and invalid UTF-8 is decoded as replacement characters.
Other columns may have any name, but are overwritten by output columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
