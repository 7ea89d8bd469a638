"""Operators that prepare text corpora for training language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column, and share these rules:

- Null text is treated as empty. Text is never truncated.
- A document is identified by its id and text. Documents are ordered by id, nulls last, with ties
  broken by a checksum of the text.
- Rows with the same id and text are duplicates of one document; each receives its result.
- Operators that annotate or filter pass other columns through unchanged. An input column with
  the same name as an output column is overwritten; no other column names are reserved.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
