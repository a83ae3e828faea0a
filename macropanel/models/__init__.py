"""Model fitting and simulation.

Spark aggregates the data into statistics whose size is independent of the input size, such as one
row per year, and applies the fitted parameters to all rows. NumPy processes Arrow batches in tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
