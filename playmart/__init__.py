"""Listening data on Spark.

Python functions of this package travel to worker processes by value, so a cluster runs the jobs
without having the package installed on its machines.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
