"""vesper: vector, text, graph and series analytics as Spark DataFrame jobs.

Every operator takes DataFrames and returns a DataFrame. Nothing is collected
to the driver except small, size-checked models (centroids, codebooks, weights).
"""

import sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Python workers may not have this package installed: ship the library's own
# functions (Arrow kernels, grouped-map bodies) by value with each task.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
