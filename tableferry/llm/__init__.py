"""Prepare replicated text for language-model training: filter, deduplicate, mix and archive it.

Operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text`` column.
Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- A word is a sequence of characters other than ASCII whitespace.
- Other columns may have any name. Reports omit them and filters pass them through unchanged.
- An empty input produces an empty output with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
