"""loadsnap: current-state snapshots and retail analytics over load histories, on Spark.

Staging catalogs receive the same retail tables again and again, one load after another.
This library keeps the newest version of every business key (the "current" snapshot),
publishes the snapshots as Parquet, maintains them incrementally from streams of new
files, and builds audit, history and analytics reports on top of them.

Layout:

* ``operators``  -- reusable DataFrame operators (latest row per key, version history,
  distributed running totals, interval islands).
* ``functions``  -- column expressions (code normalisation, date ids, safe ratios).
* ``sources``    -- readers for load-history tables, drifting load files and comment dumps.
* ``sinks``      -- snapshot writes and single-file publishing.
* ``plans``      -- DataFrame-to-DataFrame query logic, one module per subject.
* ``streaming``  -- Structured Streaming maintenance of snapshots and reports.
* ``jobs``       -- runnable entry points taking ``(spark, input_root, ...)``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run on executors are sent with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
