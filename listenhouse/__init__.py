"""Listening-history warehouse on Apache Spark.

Pages of recently played tracks are flattened into albums, artists, tracks and plays, staged by
day and appended to a star schema. Audits, reports and models read the loaded data.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
