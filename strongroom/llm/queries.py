"""Jobs that run the operators on a folder of Parquet tables with production settings.

The folder contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``) and ``benchmark``
(``item_id``, ``text``). The ``TOKENIZER_DIR`` environment variable points to the folder with the tokenizer file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    near_dedup,
    packing,
    pii,
    quality,
    secret_scan,
    substring_dedup,
    token_counts,
)
from strongroom.llm.corpus import select_texts_with_id, deduplicate_by_id
from strongroom.llm.pii_examples import generate_synthetic_examples
from strongroom.llm.spans import span_summary
from strongroom.sources.parquet import STRICT_READ_OPTIONS

__all__ = [
    "benchmark_contamination",
    "deduplicated_lines",
    "document_token_counts",
    "exact_duplicate_groups",
    "near_duplicate_groups",
    "packed_pieces",
    "personal_data_spans",
    "quality_scores",
    "repeated_passages",
    "secret_spans",
]

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the production tokenizer in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> quality.QualityModel:
    """Train the quality model on ``docs`` using the folder's labels, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return quality.train_quality_model(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report the benchmark items, if any, that each document leaks."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return the position of each document chunk."""
    return packing.pack_documents(
        read_table(spark, folder, "documents"), tokenizer_file()
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its retained exact duplicate, ignoring whitespace, with the normalised text's SHA-256."""
    docs = read_table(spark, folder, "documents")
    digest = F.sha2(exact_dedup.without_white_space(F.col("text")), 256).alias(
        "text_sha256"
    )
    return exact_dedup.exact_duplicates(docs).join(
        select_texts_with_id(deduplicate_by_id(docs)).select("doc_id", digest), "doc_id"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base span counts by kind and the offsets of all its PII spans."""
    model = pii.train_pii_model(generate_synthetic_examples(spark))
    detections = pii.find_personal_data(read_table(spark, folder, "documents"), model)
    return detections.select("doc_id", *span_summary(pii.BASE_KINDS))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 2 of an earlier line in the corpus."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts per generic rule and the offsets of all its secrets."""
    detections = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return detections.select(
        "doc_id", *span_summary([rule.kind for rule in secret_scan.RULES if rule.base])
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality_model(spark, docs, folder))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in duplicate spans of at least 200 bytes, and the SHA-256 of the rest."""
    return substring_dedup.remove_repeated_spans(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (removed, span) -> removed + span.end - span.start) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"), tokenizer_file()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linked by three-word shingle similarity of at least 0.85."""
    similarity = near_dedup.Similarity(words=3, threshold=0.85)
    return near_dedup.near_duplicates(
        read_table(spark, folder, "documents"), similarity
    )
