"""Token counting with a two-tier map-side cache.

The first tier is a broadcast hash table of token counts for the corpus's most frequent pre-tokens. Misses fall back
to the second tier, a worker-local cache, and only then to the tokenizer. Counting takes a single pass with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strongroom.llm.buffers import sizes_to_offsets
from strongroom.llm.corpus import select_texts
from strongroom.llm.pretokens import HashTable, Vocabulary, worker_encoder
from strongroom.llm.tasks import map_texts, split_batches, tree_reduce_partitions

MAX_FREQUENT_PRETOKEN_BYTES = 64
"""Maximum size in bytes of a pre-token in the broadcast cache. Longer ones use the worker-local caches."""


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache: HashTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizer library without added tokens.

    Null or empty text has zero tokens, and long text is not truncated. Null and duplicate ids pass through, other
    columns are ignored, and empty input returns an empty result.

    Args:
        cache: the result of :func:`build_token_count_cache` for this tokenizer. It does not affect the counts, so a
            cache from an earlier or smaller corpus can be reused to skip the pass that builds one.
    """
    context = docs.sparkSession.sparkContext
    broadcast_cache = context.broadcast(
        cache or build_token_count_cache(docs, tokenizer_file)
    )
    vocabulary = context.broadcast(Vocabulary.read(tokenizer_file))

    def count_batch_tokens(batch: pa.RecordBatch) -> Sequence:
        encoder = worker_encoder(vocabulary.value)
        pretokens = encoder.split(batch["text"])
        keys = pretokens.keys
        token_counts = broadcast_cache.value.get(keys.values).astype(np.int64)
        misses = np.flatnonzero(token_counts < 0)
        token_counts[misses] = encoder.lengths(
            keys.values[misses], lambda indices: pretokens.spellings(misses[indices])
        )
        return (
            batch["doc_id"],
            pretokens.texts.sizes,
            np.diff(sizes_to_offsets(token_counts)[keys.offsets]),
        )

    return map_texts(
        select_texts(docs),
        count_batch_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


def build_token_count_cache(
    docs: DataFrame, tokenizer_file: str, entries: int = 1 << 16
) -> HashTable:
    """Build a table mapping the hashes of the most frequent pre-tokens to their token counts, at 20 bytes per entry.

    Each task counts pre-tokens across all of its texts in bounded memory and emits one summary of the top ``entries``
    hashes, with their frequencies and token counts. The pre-tokens themselves are never shuffled.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.read(tokenizer_file)
    )

    def summarise_partition(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        encoder = worker_encoder(vocabulary.value)
        frequency_tables = [
            _build_frequency_table(
                np.empty(0, np.uint64),
                np.empty(0, np.int64),
                pa.array([], pa.large_binary()),
            )
        ]
        for chunk in split_batches(batches):
            pretokens = encoder.split(chunk["text"])
            cacheable_indices = np.flatnonzero(
                np.diff(pretokens.bounds) <= MAX_FREQUENT_PRETOKEN_BYTES
            )
            keys, counts, example_indices = _sum_weights_by_key(
                pretokens.keys.values[cacheable_indices]
            )
            frequency_tables.append(
                _build_frequency_table(
                    keys,
                    counts,
                    pretokens.spellings(cacheable_indices[example_indices]),
                )
            )
            if sum(map(len, frequency_tables)) > 8 * entries:
                frequency_tables = [_merge_top_k(frequency_tables, 2 * entries)]
        top_k = _merge_top_k(frequency_tables, entries)
        keys = top_k["key"].to_numpy()
        return _build_frequency_table(
            keys,
            top_k["count"],
            encoder.lengths(keys, top_k["value"].take).astype(np.int16),
        )

    summary = tree_reduce_partitions(
        select_texts(docs).select("text"),
        summarise_partition,
        lambda *summaries: _merge_top_k(summaries, entries),
    )
    cache = HashTable(entries, np.int16)
    cache.add(summary["key"].to_numpy(), summary["value"].to_numpy())
    return cache


def _build_frequency_table(
    keys: Sequence, counts: Sequence, values: Sequence
) -> pa.Table:
    return pa.table({"key": keys, "count": counts, "value": values})


def _merge_top_k(frequency_tables: Sequence[pa.Table], entries: int) -> pa.Table:
    combined = pa.concat_tables(frequency_tables)
    keys, counts, example_indices = _sum_weights_by_key(
        combined["key"].to_numpy(), combined["count"].to_numpy()
    )
    top_indices = np.argsort(-counts, kind="stable")[:entries]
    return _build_frequency_table(
        keys[top_indices],
        counts[top_indices],
        combined["value"].take(example_indices[top_indices]),
    )


def _sum_weights_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their total weights and the index of one occurrence of each."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy()
    example_indices = np.empty(len(encoded.dictionary), np.int64)
    example_indices[codes] = np.arange(len(codes))
    return (
        encoded.dictionary.to_numpy(),
        np.bincount(codes, weights).astype(np.int64),
        example_indices,
    )
