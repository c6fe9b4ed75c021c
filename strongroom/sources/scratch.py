"""Shared scratch folder for intermediate results.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. The data then survives executor
loss, downstream steps read only the columns they need, and the planner knows its actual size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from strongroom.sources.parquet import WriteResult, write_parquet
from strongroom.sources.storage import Folder

_temp_scratch_root: ContextVar[str | None] = ContextVar(
    "temporary scratch folder", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strongroom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, grouped by application ID to simplify cleanup after an application ends."""
    parent = (
        _temp_scratch_root.get()
        or f"{get_scratch_root(spark)}/strongroom/{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's intermediate results to a temporary folder that is deleted on exit."""
    with Folder(spark, new_scratch_path(spark, "steps")).temporary() as folder:
        token = _temp_scratch_root.set(folder.location)
        try:
            yield
        finally:
            _temp_scratch_root.reset(token)


def materialize(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Materialize ``rows`` in the scratch folder, computing the named aggregates in the same pass."""
    spark = rows.sparkSession
    return write_parquet(spark, rows, new_scratch_path(spark, "rows"), **metrics)
