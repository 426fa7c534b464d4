"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
takes a DataFrame with an integer `doc_id` and a `text` column, and handles edge cases as follows:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Documents are identified by the composite key (`doc_id`, `text`). A null id is valid and sorts
  first, and rows with the same id but different text are distinct documents.
- Other columns may have any name. When they are passed through, an output column replaces an input
  column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is shipped to executors with the tasks that use it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
