"""Prepare a text corpus for language-model training: extraction, filtering, deduplication, mixing and tokenisation.

Operators take a DataFrame with ``doc_id`` and ``text`` columns, plus ``lang`` and ``source`` where documented.
Unless a docstring says otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string. Texts are never truncated.
- A null id, language or source is treated as a regular value; null ids sort first.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- Other columns pass through. A column whose name matches an output column (case-insensitively) is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
