"""Detect benchmark items that have leaked into a corpus, either verbatim or paraphrased.

Each document passage is embedded in a latent semantic space and compared with the benchmark passages by cosine
similarity. The text around each candidate is then verified against the full item, using their word-level longest
common subsequence (LCS) and whether it contains the item's answer.

A fixed-rank space becomes less discriminative as the benchmark grows, and a short excerpt barely affects a passage's
embedding. Any other region that has enough of an item's words to be a leak is therefore verified in the same way.

The benchmark is broadcast in blocks of bounded size. Each block costs one pass over the corpus, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.corpus import select_texts_with_id, select_texts
from strongroom.llm.item_words import ItemWordIndex, region_padding
from strongroom.llm.latent import (
    BLOCK_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    hash_normalised_words,
    squared_norms,
    hashes_to_terms,
)
from strongroom.llm.tasks import map_texts, make_text_udf
from strongroom.operators.sets import union_all
from strongroom.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
"""Approximate size of the benchmark block searched in each pass. Its embeddings take five times as much memory."""

_QUERIES_PER_MATMUL = 512
_PAIRS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a match as a leak.

    Attributes:
        latent_cosine: minimum cosine similarity in the latent space for a pair of passages to be a candidate.
        term_cosine: minimum cosine similarity of the pair's full TF-IDF vectors. Candidates from the word index
            bypass both cosine filters.
        copy_share: minimum fraction of the item's words that must appear in order for a ``copy``.
        excerpt_words: minimum number of consecutive item words for an ``excerpt``.
        paraphrase_share: minimum overlap for a ``paraphrase``, both by in-order words and by TF-IDF weight. The item's
            answer must be present too. A long region can match that much of a short item by chance, so it must also
            meet ``term_cosine``, or reach this overlap within a window 25% longer than the item.
        answer_words: if an item has no answer, this many of its last high-IDF words are used as the answer.
    """

    latent_cosine: float = 0.4
    term_cosine: float = 0.2
    copy_share: float = 0.7
    excerpt_words: int = 13
    paraphrase_share: float = 0.45
    answer_words: int = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    **fit_params: int,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``kind``, ``cosine``, ``overlap`` and ``answer_found`` per row and leaked item.

    ``overlap`` is the fraction of the item's words in the LCS. If several regions match, the one with the highest
    overlap is reported, with ties broken by similarity. Texts are never truncated. A text or item that is null or has
    no words matches nothing. Null and duplicate ids pass through, extra columns are ignored, and the result is empty
    if either input is.

    Args:
        benchmark: ``item_id``, ``text`` and, optionally, ``answer``.
        fit_params: keyword arguments for :func:`~strongroom.llm.latent.fit_latent_space`.
    """
    item_id_type = dict(benchmark.select("item_id").dtypes)["item_id"]
    schema = f"doc_id bigint, item_id {item_id_type}, kind string, cosine double, overlap double, answer_found boolean"
    search_fns = (
        partial(_find_batch_leaks, searcher)
        for searcher in _broadcast_searchers(docs, benchmark, criteria, fit_params)
    )
    return union_all(
        [
            materialize(map_texts(_select_valid_utf8_texts(docs), fn, schema)).read()
            for fn in search_fns
        ]
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    **fit_params: int,
) -> DataFrame:
    """Return a ``contaminated`` flag, the leaked ``item_ids`` and the maximum ``overlap`` per non-null ``doc_id``."""
    leaks = find_leaks(docs, benchmark, criteria, **fit_params).groupBy("doc_id")
    leaks = leaks.agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return (
        select_texts_with_id(docs)
        .select("doc_id")
        .distinct()
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "overlap IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(overlap, 0) AS overlap",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    **fit_params: int,
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, preserving all columns.

    Rows are filtered on their text during the scan, so they are dropped even if ``doc_id`` is null or duplicated.
    """
    for block_index, searcher in enumerate(
        _broadcast_searchers(docs, benchmark, criteria, fit_params)
    ):
        # Materialize between blocks so that a worker holds only one block at a time.
        docs = materialize(docs).read() if block_index else docs
        is_clean = make_text_udf(
            docs.sparkSession, partial(_uncontaminated_mask, searcher), "boolean"
        )
        docs = docs.filter(is_clean(F.make_valid_utf8(F.col("text").cast("string"))))
    return docs


def _select_valid_utf8_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _broadcast_searchers(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria,
    fit_params: dict[str, int],
) -> Iterator[Broadcast]:
    """Fit the latent space, then yield a broadcast :class:`BenchmarkSearcher` for each benchmark block."""
    answer_expr = "answer" if "answer" in benchmark.columns else "NULL"
    text_exprs = (
        f"make_valid_utf8(coalesce(CAST({name} AS string), ''))"
        for name in ("text", answer_expr)
    )
    items = (
        benchmark.selectExpr("item_id", *text_exprs)
        .toDF("item_id", "text", "answer")
        .distinct()
    )
    items = materialize(
        items, size=F.expr("sum(100 + octet_length(text) + octet_length(answer))")
    )
    space = fit_latent_space(_select_valid_utf8_texts(docs), items.read(), **fit_params)
    num_blocks = 1 + (items.metrics["size"] or 0) // BLOCK_BYTES
    for block_index in range(num_blocks):
        block = items.read().filter(
            F.pmod(F.xxhash64("item_id", "text", "answer"), F.lit(num_blocks))
            == block_index
        )
        yield docs.sparkSession.sparkContext.broadcast(
            BenchmarkSearcher(block.toArrow(), space, criteria)
        )


def _find_batch_leaks(searcher: Broadcast, batch: pa.RecordBatch) -> Sequence:
    return searcher.value.leaks(batch)


def _uncontaminated_mask(searcher: Broadcast, texts: pa.Array) -> pa.Array:
    rows = np.arange(len(texts))
    contaminated_rows, *_ = searcher.value.leaks(
        pa.record_batch({"doc_id": rows, "text": texts})
    )
    return pa.array(~np.isin(rows, contaminated_rows))


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-vector algorithm of Allison and Dix (1986)."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(left):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in filter(position_masks.__contains__, right):
        matched = unmatched & position_masks[word]
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


class BenchmarkSearcher:
    """A block of benchmark items, embedded and indexed for leak detection."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: LeakCriteria):
        self._ids = items["item_id"].combine_chunks()
        self._space = space
        self._test = criteria
        self._items = Passages.of(items["text"].combine_chunks())
        self._answers = hash_normalised_words(items["answer"].combine_chunks())
        self._vectors, self._norms = space.embed(self._items), squared_norms(
            self._items.terms(), space.idf
        )
        overlap_thresholds = criteria.copy_share, criteria.paraphrase_share
        self._words = ItemWordIndex(
            self._items.words, space.idf, criteria.excerpt_words, *overlap_thresholds
        )

    def leaks(self, batch: pa.RecordBatch) -> Sequence:
        """Return the output columns of :func:`find_leaks` for a batch of documents."""
        passages = Passages.of(batch["text"])
        best_matches = {}
        seen = set()
        vectors = self._space.embed(passages)
        for cosine, passage, query in sorted(
            self.candidates(passages, vectors), reverse=True
        ):
            row = passages.rows[passage]
            item = self._items.rows[query]
            item_start = passages.starts[passage] - self._items.starts[query]
            if (row, item, item_start) not in seen:
                seen.add((row, item, item_start))
                kind, overlap, answer_found = self._judge(
                    item, passages.words[row], item_start
                )
                if kind and (
                    (row, item) not in best_matches
                    or overlap > best_matches[row, item][2]
                ):
                    best_matches[row, item] = kind, cosine, overlap, answer_found
        for overlap_bound, row, item, item_start in self._words.places(passages.words):
            best_overlap = (
                best_matches[row, item][2] if (row, item) in best_matches else 0
            )
            if overlap_bound > best_overlap and (row, item, item_start) not in seen:
                seen.add((row, item, item_start))
                kind, overlap, answer_found = self._judge(
                    item, passages.words[row], item_start
                )
                if kind and overlap > best_overlap:
                    cosine, is_similar = self._closeness(
                        item, passages, vectors, row, item_start
                    )
                    if kind := self._judge(
                        item, passages.words[row], item_start, is_similar
                    )[0]:
                        best_matches[row, item] = kind, cosine, overlap, answer_found
        rows, items = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        match_columns = (
            [match[field] for match in best_matches.values()] for field in range(4)
        )
        return batch["doc_id"].take(rows), self._ids.take(items), *match_columns

    def candidates(
        self, passages: Passages, vectors: np.ndarray | None = None
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (latent cosine, document passage index, item passage index) for each candidate pair."""
        vectors = self._space.embed(passages) if vectors is None else vectors
        for offset in range(0, len(self._vectors), _QUERIES_PER_MATMUL):
            cosines = vectors @ self._vectors[offset : offset + _QUERIES_PER_MATMUL].T
            similar_pairs = np.flatnonzero(cosines >= self._test.latent_cosine)
            for pairs in np.array_split(
                similar_pairs, 1 + len(similar_pairs) // _PAIRS_PER_BATCH
            ):
                passage_ids = pairs // cosines.shape[1]
                queries = offset + pairs % cosines.shape[1]
                mask = self._share_terms(passages.terms(passage_ids), queries)
                yield from zip(
                    cosines.ravel()[pairs[mask]].tolist(),
                    passage_ids[mask].tolist(),
                    queries[mask].tolist(),
                )

    def _share_terms(self, terms: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Check whether each row of ``terms`` and its paired item passage meet the ``term_cosine`` threshold."""
        idf = self._space.idf
        doc_sq_norms = squared_norms(terms, idf)
        query_sq_norms = self._norms[queries]
        dot_products = (
            squared_norms(np.hstack([terms, self._items.terms(queries)]), idf)
            - doc_sq_norms
            - query_sq_norms
        ) / 2
        return dot_products >= self._test.term_cosine * np.sqrt(
            doc_sq_norms * query_sq_norms
        )

    def _closeness(
        self,
        item: int,
        passages: Passages,
        vectors: np.ndarray,
        row: int,
        item_start: int,
    ) -> tuple[float, bool]:
        """Return the maximum latent cosine over item/region passage pairs, and whether any meets ``term_cosine``."""
        item_len = len(self._items.words[item])
        passage_ids = np.arange(*np.searchsorted(passages.rows, [row, row + 1]))
        offsets = passages.starts[passage_ids] - item_start
        passage_ids = passage_ids[
            (offsets > -region_padding(item_len) - 2 * BLOCK_WORDS)
            & (offsets < item_len + region_padding(item_len))
        ]
        queries = np.arange(*np.searchsorted(self._items.rows, [item, item + 1]))
        is_similar = any(
            self._share_terms(
                passages.terms(passage_ids), np.full(len(passage_ids), query)
            ).any()
            for query in queries
        )
        return (
            float((vectors[passage_ids] @ self._vectors[queries].T).max()),
            is_similar,
        )

    def _judge(
        self, item: int, doc_words: np.ndarray, item_start: int, is_similar: bool = True
    ) -> tuple[str | None, float, bool]:
        """Classify the match between an item and its aligned document region, padded to allow for inserted words."""
        words = self._items.words[item].tolist()
        criteria = self._test
        padding = region_padding(len(words))
        region = doc_words[
            max(item_start - padding, 0) : item_start + len(words) + padding
        ].tolist()
        lcs_len = lcs_length(words, region)
        answer = self._answer(item)
        overlap = lcs_len / len(words)
        answer_found = 3 * len(answer.intersection(region)) >= 2 * len(answer)
        if overlap >= criteria.copy_share:
            return "copy", overlap, answer_found
        # Weight by IDF, since common words alone can make up half of a short item.
        weights = self._space.idf[hashes_to_terms(self._items.words[item])]
        weighted_overlap = np.average(
            list(map(set(region).__contains__, words)), weights=weights
        )
        if min(overlap, weighted_overlap) >= criteria.paraphrase_share and answer_found:
            window_size = len(words) + len(words) // 4
            windows = (
                region[start : start + window_size]
                for start in range(max(len(region) - window_size, 0) + 1)
            )
            window_overlaps = (
                lcs_length(words, window) / len(words) for window in windows
            )
            if is_similar or any(
                window_overlap >= criteria.paraphrase_share
                for window_overlap in window_overlaps
            ):
                return "paraphrase", overlap, answer_found
        is_excerpt = (
            lcs_len >= criteria.excerpt_words
            and SequenceMatcher(None, words, region, autojunk=False)
            .find_longest_match()
            .size
            >= criteria.excerpt_words
        )
        return "excerpt" if is_excerpt else None, overlap, answer_found

    def _answer(self, item: int) -> set[int]:
        """Return the word hashes of an item's answer, which counts as found if at least two thirds are present."""
        if len(explicit_answer := self._answers[item]):
            return set(explicit_answer.tolist())
        words = self._items.words[item]
        idf = self._space.idf[hashes_to_terms(words)]
        return set(words[idf >= np.median(idf)][-self._test.answer_words :].tolist())
