"""Operators that turn a raw text corpus into training data for language models.

All operators share the following edge-case behavior and document any additions in their docstrings:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Input text is never truncated, regardless of length.
- An empty input produces an empty result with the usual schema.
- Operators read only their documented columns, so extra columns cannot cause name collisions.
  Operators that filter or edit documents return exactly the input columns.

They rely on `payledger.session.apply_runtime_defaults` to limit batch sizes and split skewed keys.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
