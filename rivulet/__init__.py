"""rivulet: Spark jobs for game-review monitoring, behaviour histories, comment
word frequencies, log triage and contact merging, over topic-feed tables and streams.

Layout:
  sources/    readers for tables, topic feeds, log directories, sockets and Kafka
  functions/  column expressions (text, JSON messages, time buckets, dictionary segmentation)
  operators/  reusable DataFrame -> DataFrame building blocks (relational, cells, history, alarms, ...)
  plans/      the jobs themselves, each a function of (spark, table_dir) returning a DataFrame
  streaming/  micro-batch runners and replay-safe sinks for the same jobs on streams
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so executors need no install.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
