"""eventide: keyed event-processing jobs on Spark.

Batch and Structured Streaming jobs over keyed event data: tokenizing and
counting delimited text, parsing sensor readings, event-time windows with a
global watermark, allowed lateness and a late side output, per-key running
state, tag routing, message-topic records and key-value upserts.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; the ``plans`` package wires them into whole jobs that
read a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors (pandas UDFs, table functions, grouped
# maps) are shipped by value, so executors need no installed copy of this
# package; only Spark, pandas and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
