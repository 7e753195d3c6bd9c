"""Text corpus preprocessing for language-model training.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless an operator says otherwise:

- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- texts are processed whole, so a task's memory use scales with its longest text;
- each input row produces one output row, including duplicates and rows with a null ``doc_id``;
- extra columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual output schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
