"""Run test cases concurrently, since tests on small tables spend most of their time waiting for Spark."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_cases_concurrently(
    spark: SparkSession, run_case: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Call ``run_case`` for each case in a thread pool and return the completed futures, keyed by case.

    Calling ``result()`` on a future re-raises any exception from that case.
    """
    with ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(inheritable_thread_target(spark)(run_case), case)
            for case in cases
        }
