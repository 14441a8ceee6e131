"""Spark jobs for threat hunting over cloud audit logs.

Each job has two forms: a DataFrame transformation, and a built-in query ``(spark, data_dir)``
that applies it to the Parquet tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
