"""kestrel: reporting and data jobs for a mobile subscription service, written as Spark DataFrame plans.

Every job is a function from DataFrames to a DataFrame, so Catalyst sees the whole plan and can
push filters and column pruning into the Parquet scans. ``kestrel.jobs`` binds each job to a
folder of Parquet tables; ``kestrel.plans`` holds the plans themselves; ``kestrel.operators``
holds the reusable building blocks (deduplication, sessions, calendars, top-k, graph and vector
operators); ``kestrel.streaming`` holds the Structured Streaming jobs.
"""

__all__ = ["jobs"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python helpers (Pandas UDF bodies) with the tasks, so executors run them
# even where the package is not installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
