"""Corpus preprocessing for language model training: filtering, deduplication, scanning and tokenization.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as an empty string, and texts are never truncated;
- each input row produces one output row, including duplicates and rows with a null ``doc_id``;
- empty input produces an empty result with the usual schema;
- other columns are ignored by reports and passed through by filters, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and models by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
