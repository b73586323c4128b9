"""Flight on-time analytics on Apache Spark.

The package ingests flight reports, converts them to UTC events, and trains and serves models that
answer one question: given the departure delay, should the traveller cancel the meeting at the
destination?
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so executors need NumPy and PyArrow but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
