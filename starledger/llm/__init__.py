"""Text corpus preprocessing for language-model training.

Nothing else in the library imports this package. Each operator has its own module and takes
DataFrames; `jobs` binds them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
