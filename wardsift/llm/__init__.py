"""Operators that turn a raw text corpus into training data for language models.

They take `documents`, a DataFrame with integer `doc_id` and string `text`, and share these rules:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Rows with a null `doc_id` cannot be referenced, so they are dropped from every result.
- Extra columns are ignored and never cause name conflicts.
- Empty input produces empty output.

Each operator documents how it handles ties and duplicate IDs.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
