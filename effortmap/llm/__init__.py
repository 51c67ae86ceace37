"""Operators that turn a text corpus into training data for language models.

All operators take documents with an integer ``doc_id`` and a ``text``, and follow these rules:

- Null text is treated as empty, and text is never truncated.
- Each input row is a document, even if its id is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Any that share a name with an output column are replaced.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
