"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by prefix hash. Only those that collide on both keys are re-read and hashed in
full. Text is never shuffled, and group sizes are computed before the rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.corpus import select_texts_with_id, deduplicate_by_id, exclude_ids
from strongroom.operators.increments import prefilter_stored_rows
from strongroom.operators.joins import skew_join
from strongroom.sources.scratch import materialize


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    prefix_length: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document.

    Texts are duplicates if they are identical after ``normalise``. Each group keeps the text with the most code
    points, breaking ties by smallest ``doc_id``. Null and empty texts are treated as equal. Rows are deduplicated by
    ``doc_id``, rows with a null ID are excluded, other columns are ignored, and empty input gives an empty result.

    Args:
        prefix_length: number of characters in the hashed prefix. Affects performance only, never the result.
    """
    return _mark_exact_duplicates(
        select_texts_with_id(deduplicate_by_id(docs)), normalise, prefix_length
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    prefix_length: int = 64,
) -> DataFrame:
    """Return the documents kept by :func:`exact_duplicates` and rows with a null ``doc_id``, with all columns."""
    docs = deduplicate_by_id(docs)
    marked = _mark_exact_duplicates(
        select_texts_with_id(docs), normalise, prefix_length
    )
    return exclude_ids(docs, materialize(marked.filter("NOT kept").select("doc_id")))


def _mark_exact_duplicates(
    texts: DataFrame, normalise: Callable[[Column], Column], prefix_length: int
) -> DataFrame:
    norm = normalise(F.col("text"))
    fingerprints = texts.select("doc_id", norm.alias("normal")).selectExpr(
        "doc_id",
        "octet_length(normal) AS length",
        f"xxhash64(octet_length(normal), left(normal, {prefix_length})) AS prefix",
    )
    fingerprints = materialize(fingerprints).read()
    same_length = _filter_duplicate_keys(fingerprints, "length")
    same_prefix = _filter_duplicate_keys(same_length, "prefix")

    # A Bloom filter false positive only costs an extra hash and ends up in a singleton group.
    candidates = prefilter_stored_rows(texts, same_prefix, "doc_id")
    digests = candidates.select(
        "doc_id",
        F.unhex(F.sha2(norm, 256)).alias("digest"),
        F.length("text").alias("chars"),
    )
    digests = materialize(digests).read()
    groups = digests.groupBy("digest").agg(
        F.expr("min_by(doc_id, struct(-chars, doc_id)) AS keep_id"),
        F.expr("count(*) AS group_size"),
    )
    members = skew_join(
        digests.drop("chars"), groups.filter("group_size > 1"), "digest", "inner"
    )
    return fingerprints.join(members, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
    )


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    ).read()
    return materialize(skew_join(df, duplicate_keys, key, "inner")).read()
