"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. They all
follow these conventions, and each documents any additional ones:

- Rows with a null id are ignored and excluded from the output.
- Rows with the same id are treated as duplicates of one document.
- Null text has no words. There is no text length limit, and text is never truncated.
- Unrelated columns do not affect results. A column named like an output column is overwritten.
- Empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
