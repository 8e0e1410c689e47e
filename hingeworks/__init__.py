"""Feature preparation, linear SVM training and scoring for mail and hospital stays, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
