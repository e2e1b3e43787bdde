"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an
operator documents otherwise, edge cases are handled as follows:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null ``doc_id`` are kept and sort last.
- Duplicate rows each produce an output row. Filters keep one of them.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Operators that return documents pass them through, with output
  columns replacing input columns of the same name. Other operators ignore them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
