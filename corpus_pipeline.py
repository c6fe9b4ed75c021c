"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the input table directory. All stages except
the last preserve the input columns. Null text is treated as empty, texts are never truncated, extra columns pass
through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.cli import main
from strongroom.llm.decontamination import drop_contaminated
from strongroom.llm.line_dedup import drop_repeated_lines
from strongroom.llm.near_dedup import Similarity, drop_near_duplicates
from strongroom.llm.packing import pack_documents
from strongroom.llm.quality import drop_low_quality
from strongroom.llm.queries import (
    QUALITY_THRESHOLD,
    quality_model,
    read_table,
    tokenizer_file,
)
from strongroom.sources.scratch import materialize

NEAR_DUPLICATE_THRESHOLD = Similarity().threshold
"""Minimum Jaccard similarity for near duplicates. The line dedup and near dedup stages must use the same value."""


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on ``labels``. Rows with null or duplicate ids are also scored."""
    return drop_low_quality(docs, quality_model(spark, docs, sf_dir), QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines within edit distance 2, keeping the first, and drop documents with no lines left.

    Only duplicates that the next stage is confirmed to drop keep their shared lines, so it can still detect them.
    ``n_chars`` is recomputed. Rows are deduplicated by id, and rows with a null id keep all their lines.
    """
    cleaned = drop_repeated_lines(docs, spare_copies_from=NEAR_DUPLICATE_THRESHOLD)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster that shares 80% of its five-word shingles.

    Rows are deduplicated by id. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs, Similarity(threshold=NEAR_DUPLICATE_THRESHOLD))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Rows with null or duplicate ids are also checked."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, regardless of its id, into sequences of at most 2,048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).read()
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
