"""keyranges: plan, lay out and audit balanced string-key ranges with Spark.

The library cuts large tables into pieces by a string key so that they can
be read, exported or processed in parallel: it profiles a key, finds hot keys
and dense prefixes, derives contiguous key ranges that fit a row budget,
selects and counts rows by numbered keys, lays a table out with one Spark
partition per range or number, and audits range plans against the data.
Everything runs as Spark DataFrame jobs.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs and
# grouped folds) travel by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
