"""Operators that prepare text corpora for language-model training.

Each module implements one operator as a DataFrame transformation, and ``jobs`` applies them to the tables
in a data directory. Documents have ``doc_id`` and ``text`` columns. All operators follow these rules:

- Null text is treated as an empty string. Null ids sort last.
- Ids need not be unique. Results are keyed by both a row's id and its content.
- Other input columns pass through unchanged, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
