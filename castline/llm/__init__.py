"""Operators that turn raw documents into LLM training data. The rest of the library does not depend on them.

Each operator takes and returns DataFrames. It reads only the columns listed in its docstring, so extra input
columns are allowed. `queries` applies the operators to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package only needs to be installed on the submitting machine, not the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
