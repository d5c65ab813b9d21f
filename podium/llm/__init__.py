"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Its operators share these conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- Added columns overwrite input columns of the same name; all other columns pass through.
- Unless documented otherwise, duplicate rows are processed like any other rows, and empty input
  produces an empty DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
