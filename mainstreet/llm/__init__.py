"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text``. Unless an operator documents otherwise:

- it returns every input row with its results in added columns. An input column with the same name
  as an added one is overwritten, and all others pass through unchanged, regardless of name;
- null text is treated as empty, and a null id, source or language is treated as a regular value;
- every row is a document, so a repeated row is an exact duplicate;
- texts are processed in full, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
