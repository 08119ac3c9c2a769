"""Movie-rating analytics and explainable rating prediction on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.1"

# Pickle the few Python helpers that run inside tasks by value, so this package does not need to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
