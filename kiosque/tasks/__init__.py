"""NumPy and pandas helpers that run inside Spark tasks, each on one partition or tile of bounded size.

They are pickled by value, so this package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
