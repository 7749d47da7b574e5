"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. All operators follow these conventions:

- Text is never truncated, and null text is treated as empty.
- ``doc_id`` may be null or duplicated. Each row is treated as a separate document.
- Columns added by an operator overwrite input columns of the same name. All other columns pass through.
- Empty input produces an empty result with the usual schema.

``jobs`` applies the operators to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
