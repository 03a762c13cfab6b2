"""DataFrame transformations designed to tolerate heavy skew, such as one key holding a third of all rows."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy routines that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
