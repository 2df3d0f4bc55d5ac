"""Load XML files into a relational data mart on Spark, and report on the mart and its imports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle Python helpers by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
