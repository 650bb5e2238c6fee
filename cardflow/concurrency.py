"""Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, items: Sequence[Item], action: Callable[[Item], Result]
) -> list[Result]:
    """Run `action` in one thread per item, in the caller's job group, and wait for all results."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Wrap each call separately so it gets its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
