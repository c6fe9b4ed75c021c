"""Create a Spark session for the jobs and run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every column costs a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and streams run the same queries repeatedly, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The jobs also run on any other classic Spark session."""
    builder = SparkSession.builder.appName("strongroom").config(
        map={**_DEFAULT_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_all_to_completion(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[Future[T]]:
    """Run independent actions concurrently and return their futures once all have succeeded or failed."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently and return their results.

    The first error is raised only after all actions have finished, so no write is still in progress.
    """
    return [future.result() for future in run_all_to_completion(spark, actions)]
