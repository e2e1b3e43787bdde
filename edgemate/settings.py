"""Size limits, read from the Spark config so they can be tuned per cluster with ``--conf``.

The limits select physical execution strategies and never affect results.
"""

from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

BROADCAST_ROWS = "spark.edgemate.broadcastRows"
TASK_ROWS = "spark.edgemate.taskRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# A hash table row takes about 100 bytes, so one broadcast table stays within 2.5% of the heap.
_HEAP_BYTES_PER_ROW = 4000
_MAX_BROADCAST_ROWS = 8_000_000


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a broadcast lookup table.

    If not configured, the limit is derived from the smallest driver or executor heap.
    """
    if limit := spark.conf.get(BROADCAST_ROWS, None):
        return int(limit)
    return min(
        _get_min_heap_bytes(spark.sparkContext) // _HEAP_BYTES_PER_ROW,
        _MAX_BROADCAST_ROWS,
    )


@cache
def _get_min_heap_bytes(context: SparkContext) -> int:
    driver_heap = context._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if context._jsc.isLocal():
        return driver_heap
    return min(
        driver_heap,
        context._jsc.getConf().getSizeAsBytes("spark.executor.memory", "1g"),
    )


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of edges a task may hold in Python memory at once."""
    return max(1, int(spark.conf.get(TASK_ROWS, "250000")))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
