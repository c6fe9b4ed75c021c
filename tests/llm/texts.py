"""Helpers for building small synthetic test corpora from random words."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_VOCABULARY_RNG = random.Random(0)
VOCABULARY = [
    "".join(_VOCABULARY_RNG.choices(string.ascii_lowercase + "éñ", k=2 + rank % 7))
    for rank in range(4000)
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]


def generate_text(num_words: int, seed: object) -> str:
    """Generate random text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        random.Random(str(seed)).choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words)
    )


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


def corpus(
    spark: SparkSession, texts: Iterable[str | None], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    texts = pa.array(list(texts), pa.string())
    return spark.createDataFrame(
        pa.table({id_col: pa.array(range(len(texts)), pa.int64()), "text": texts})
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect one column's values, or tuples of several, into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result
