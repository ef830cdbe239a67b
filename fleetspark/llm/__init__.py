"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, operators handle edge cases as follows:

* Null text is treated as empty. Long text is never truncated.
* Rows with a duplicate ``doc_id`` each produce an output row; identical rows get identical results.
* Rows with a null ``doc_id`` also produce an output row.
* Empty input produces an empty result with the usual schema.
* Other columns are never read, so they may contain nulls and have any name, including that of an
  output column. Functions that return documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
