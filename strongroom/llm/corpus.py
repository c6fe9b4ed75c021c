"""Helpers that normalise documents to the operators' input schema and join results back to them."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.memory import trim_native_heap
from strongroom.operators.joins import skew_join
from strongroom.sources.parquet import WriteResult, write_parquet
from strongroom.sources.scratch import materialize, new_scratch_path, temporary_scratch

BROADCAST_NUMBERS = 2_000_000
"""Maximum count of numeric values in a broadcast findings table, which keeps it under about 100 MB in memory."""


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its narrow result, then free its intermediate tables and memory."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(df.sparkSession, "rows")
        with temporary_scratch(df.sparkSession):
            result = write_parquet(df.sparkSession, operator(df, *args, **kwargs), path)
        trim_native_heap(df.sparkSession)
        return result.read()

    return wrapper


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(CAST(text AS string), '') AS text"
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, but drop rows with a null ``doc_id``."""
    return select_texts(docs).filter("doc_id IS NOT NULL")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are all kept.

    Duplicates are detected on the id column alone, so full rows are shuffled only for duplicate ids.
    """
    id_counts = select_texts_with_id(docs).groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter("count > 1").select("doc_id"))
    if not duplicate_ids.row_count:
        return docs
    duplicates = _join_on_doc_id(docs, duplicate_ids, "left_semi").selectExpr(
        "struct(*) AS row"
    )
    max_text_row = F.expr("max_by(row, struct(row.text, CAST(row AS string))) AS row")
    return exclude_ids(docs, duplicate_ids).union(
        duplicates.groupBy("row.doc_id").agg(max_text_row).select("row.*")
    )


def exclude_ids(docs: DataFrame, ids: WriteResult) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in the single-column table ``ids``."""
    return _join_on_doc_id(docs, ids, "left_anti")


def attach_findings(
    docs: DataFrame, findings: DataFrame, numbers_each: int = 1
) -> tuple[DataFrame, str]:
    """Left-join an array of findings to each document, and return the result and the new column's name.

    Unmatched documents get an empty array. If the findings are small enough to broadcast, the texts are not
    shuffled; otherwise they are shuffled once.

    Args:
        findings: two columns, a unique ``doc_id`` and an array.
        numbers_each: count of numeric values per array element, used to estimate the broadcast size.
    """
    name = _unique_column_name(docs, "findings")
    materialized = materialize(
        findings.toDF("doc_id", name), elements=F.sum(F.size(name))
    )
    lookup = _broadcast_if_small(
        materialized, numbers_each * (materialized.metrics["elements"] or 0)
    )
    joined = docs.join(lookup, docs["doc_id"] == lookup["doc_id"], "left")
    return (
        joined.select(docs["*"], F.coalesce(lookup[name], F.array()).alias(name)),
        name,
    )


def join_materialized(
    df: DataFrame, lookup: WriteResult, on: str, how: str
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized numeric table that has one row per join key."""
    if _can_broadcast(lookup):
        return df.join(F.broadcast(lookup.read()), on, how)
    return skew_join(df, lookup.read(), on, how)


def _join_on_doc_id(docs: DataFrame, ids: WriteResult, how: str) -> DataFrame:
    join_key = _unique_column_name(docs, "listed")
    return docs.join(
        _broadcast_if_small(ids).toDF(join_key), F.col("doc_id") == F.col(join_key), how
    )


def _unique_column_name(docs: DataFrame, name: str) -> str:
    return (
        _unique_column_name(docs, f"{name}_")
        if name in map(str.lower, docs.columns)
        else name
    )


def _broadcast_if_small(table: WriteResult, nested_value_count: int = 0) -> DataFrame:
    return (
        F.broadcast(table.read())
        if _can_broadcast(table, nested_value_count)
        else table.read()
    )


def _can_broadcast(table: WriteResult, nested_value_count: int = 0) -> bool:
    """Check that the session allows broadcast joins and that the size recorded at write time is within the limit."""
    broadcast_enabled = not table.spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        broadcast_enabled
        and table.row_count * len(table.types) + nested_value_count <= BROADCAST_NUMBERS
    )
