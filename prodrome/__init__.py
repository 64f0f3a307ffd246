"""Differential-diagnosis analytics on PySpark.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations, ``sources`` reads and
writes tables, ``models`` holds fitted models, and ``plans`` and ``streaming`` combine them into jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle by value the few functions that run in Python workers, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
