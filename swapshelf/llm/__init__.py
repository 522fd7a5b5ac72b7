"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and returns one. `jobs` applies them to the tables in a directory.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
