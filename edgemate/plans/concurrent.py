"""Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in threads that inherit the job group; return their results in order."""
    with ThreadPoolExecutor() as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> list[Any]:
    """Apply ``action`` to each item in a bounded thread pool, e.g. for slow file system calls."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
