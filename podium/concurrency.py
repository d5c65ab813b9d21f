"""Run independent Spark actions concurrently so that stragglers in one do not block the others."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    on_interrupt: Callable = lambda: None,
) -> list:
    """Run `action` on all items concurrently in the caller's job group; return results in order.

    Blocks until every action finishes, so actions that run indefinitely need an `on_interrupt`
    callback to stop them.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        except KeyboardInterrupt:
            on_interrupt()
            raise
