"""tagflow: change-log analytics for toll and parking establishments and vehicle tags on Spark.

The library reduces keyed change logs to their current state, publishes upserts and deletes,
counts and collects by group, joins tags to the establishments of their group (at the current
state or as of each record) and keeps the results current with Structured Streaming.

Sub-packages:

* ``functions`` - column expressions (record validity, binary framing, JSON field checks).
* ``sources`` - log readers, JSON and wire-format ingest, Avro datasets and keyed-log sinks.
* ``operators`` - generic change-log operators on DataFrames (latest per key, changes, joins).
* ``plans`` - the domain jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - continuous versions of the jobs with checkpoints.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (Arrow-batch decoders, stateful stream functions)
# are shipped with the task by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
