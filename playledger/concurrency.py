"""Submit independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENCY = 16


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run actions concurrently and wait for all; return their results or raise the first error."""
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
