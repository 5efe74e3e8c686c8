"""Operators that prepare text corpora for training language models.

The rest of the library doesn't depend on this package. `queries` applies each operator to the
corpus tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
