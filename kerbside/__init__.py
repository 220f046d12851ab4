"""Bus position feeds, journey summaries and service analytics on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the UDF helpers by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
