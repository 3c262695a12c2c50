"""Operators that clean, score and tokenize a corpus of training text.

They share these conventions:

- A corpus is a DataFrame with the columns ``doc_id`` (an integer) and ``text``.
- Null text is treated as an empty string. Documents are always processed in full.
- An operator that annotates a corpus returns every input row once, with all its columns.
  Output columns overwrite input columns of the same name.
"""

from pyspark import cloudpickle

import wavetally

# Pickle task code by value so that executors only need the dependencies, not this package.
cloudpickle.register_pickle_by_value(wavetally)
