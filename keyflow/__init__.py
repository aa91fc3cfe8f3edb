"""keyflow: keyed event-log analytics on Apache Spark.

Logs are tables of records in a common envelope (``partition``, ``offset``,
``ts``, ``key``, ``value``).  The package turns such logs into streams of
facts, changelog tables, running and windowed aggregates, interval and as-of
joins and periodic snapshots, for batch DataFrames and Structured Streaming.

Sub-packages:

* ``sources``   - declared log schemas, readers, log-folder sinks, versioned tables
* ``functions`` - column expressions: order-number test, byte codecs, Avro frames
* ``operators`` - DataFrame -> DataFrame building blocks (ordered scans, tables,
  aggregates, windows, joins, snapshots, log quality)
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` - the continuous forms of the jobs
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions handed to Spark (pandas UDFs, stateful stream functions) are
# pickled by value, so executors run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
