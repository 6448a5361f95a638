"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Any]],
    at_most: int | None = None,
) -> list[Any]:
    """Run the actions in a thread pool and return their results in input order.

    Their Spark jobs inherit the caller's job group and scheduler pool.
    """
    pool = ThreadPoolExecutor(at_most or max(1, len(actions)))
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
