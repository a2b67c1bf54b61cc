"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, null text is treated as empty, text is never truncated, null and duplicate IDs are allowed,
other columns are ignored regardless of name, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
