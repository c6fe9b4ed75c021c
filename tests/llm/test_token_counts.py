"""Tests for token counting and the cached encoder, checked against the reference tokenizer libraries."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strongroom.llm.pretokens import Encoder, HashTable, Vocabulary
from strongroom.llm.queries import tokenizer_file
from strongroom.llm.token_counts import count_tokens, build_token_count_cache
from tests.llm.texts import collect_by_doc_id, corpus, generate_text

FRAGMENTS = [
    *"as'1 \n\t.é٣  　\u0085\x1c\0漢😀",
    "  ",
    "'ll",
    "'S",
    "word",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Vocabulary.read(tokenizer_file()))


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_cached_encoder_matches_reference_token_ids(encoder, library, texts):
    ids = encoder.ids(pa.array(texts))
    for row, text in enumerate(texts):
        assert ids[row].tolist() == library.encode(text, add_special_tokens=False).ids


def test_full_cache_resets_without_changing_token_ids(library, monkeypatch):
    monkeypatch.setattr("strongroom.llm.pretokens.CACHED_PRETOKENS", 16)
    small_cache_encoder = Encoder(Vocabulary.read(tokenizer_file()))
    for text in (generate_text(200, seed) for seed in range(3)):
        assert (
            small_cache_encoder.ids(pa.array([text])).values.tolist()
            == library.encode(text).ids
        )


def test_hash_table_resolves_collisions():
    table = HashTable(64)
    keys = np.arange(1, 101, dtype=np.uint64)
    table.add(keys, np.arange(100))
    assert table.get(keys).tolist() == [*range(64), *[-1] * 36]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    path = str(Path(tokenizer_file()).with_name(name))
    texts = [
        None,
        "",
        " ",
        "It's  two\n\nlines.",
        "end <|endoftext|>  again",
        "漢字 😀",
        generate_text(20_000, 1),
    ]
    if name.endswith(".json"):
        counts = map(
            len,
            Tokenizer.from_file(path).encode_batch(
                [t or "" for t in texts], add_special_tokens=False
            ),
        )
    else:
        counts = map(
            len,
            sentencepiece.SentencePieceProcessor(model_file=path).encode(
                [t or "" for t in texts]
            ),
        )
    expected = dict(
        enumerate(zip((len((text or "").encode()) for text in texts), counts))
    )
    assert (
        collect_by_doc_id(
            count_tokens(corpus(spark, texts), path), "n_bytes", "n_tokens"
        )
        == expected
    )


def test_caches_most_frequent_pretokens_and_counts_without_shuffle(
    spark, encoder, library
):
    docs = corpus(
        spark,
        [
            " zyxwv" * 9 + " the" * 5 + f" {generate_text(3, seed)}"
            for seed in range(40)
        ],
    )
    cache = build_token_count_cache(docs, tokenizer_file(), entries=2)
    keys = encoder.split(pa.array([" zyxwv the other"])).keys.values
    assert cache.get(keys).tolist() == [len(library.encode(" zyxwv")), 1, -1]
    assert (
        "Exchange"
        not in count_tokens(docs, tokenizer_file(), cache)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
