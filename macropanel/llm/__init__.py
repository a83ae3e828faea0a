"""Operators that prepare a text corpus for language model training.

Input documents have an integer ``doc_id`` and a ``text``; some operators also read ``lang`` or
``source``. Unless documented otherwise, all operators follow these rules:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- A null ``doc_id`` sorts last, and ties on id are broken by a hash of the text. Rows with the same
  id and text are treated as one document, and each receives that document's result.
- Other columns pass through unchanged, whatever their names. A column is only overwritten if it
  has the same name as one of the operator's output columns.
- Empty input produces an empty result with the usual schema.

This package's functions are pickled by value, so it does not need to be installed on executors.
If ``spark.sql.execution.arrow.maxBytesPerBatch`` is unset, the operators set it to 4 MB.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
