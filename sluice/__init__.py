"""sluice: ingestion, incremental loading, profiling and reporting jobs on Spark.

Functions used inside Python UDFs are shipped by value, so executors do not
need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
