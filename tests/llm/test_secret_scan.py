"""Tests for secret scanning. All credentials are fake and grant no access."""

from __future__ import annotations

import base64
import hashlib
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.secret_scan import RULES, SecretScanner, find_secrets
from tests.llm import plain
from tests.llm.texts import collect_by_doc_id, corpus

SCANNER = SecretScanner(RULES)
FRAGMENTS = [
    *"=:\"' é😀\nſ",
    "token",
    "PassWord",
    "api_key",
    "secre",
    "AKIA",
    "ABCDEF12",
    "deadbeef",
    "0123456",
    "x-y",
]


def scan_secret_types(text: str) -> list[str]:
    return [span[0] for span in SCANNER.spans(text.encode())]


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "token=", "secret: "]), max_size=40).map(
        "".join
    )
)
def test_keyword_prefiltered_scan_matches_full_scan(text):
    assert [
        span[:3] for span in SCANNER.spans(text.encode()) if span[3]
    ] == plain.find_base_spans(text, plain.SECRET_RULES)


@pytest.mark.parametrize(("prefix", "kind"), [("ghp_", "github"), ("npm_", "npm")])
def test_token_requires_valid_crc32(prefix, kind):
    body = "MadeUp" * 5
    checksum = encode_base_n(
        zlib.crc32(body.encode()),
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        6,
    )
    assert scan_secret_types(f"use {prefix}{body}{checksum} here") == [kind]
    assert scan_secret_types(f"use {prefix}{body.lower()}{checksum} here") == []


def test_wallet_key_requires_valid_double_sha256_checksum():
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    number = int.from_bytes(
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4], "big"
    )
    alphabet = "".join(sorted(set(string.digits + string.ascii_letters) - set("0OIl")))
    assert scan_secret_types(encode_base_n(number, alphabet, 111)) == ["wallet"]
    assert scan_secret_types(encode_base_n(number + 1, alphabet, 111)) == []


def test_detects_jwts_url_credentials_and_pem_keys():
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    assert scan_secret_types(f"{header}.{'madeup' * 2}.{'madeup' * 3}") == ["jwt"]
    assert scan_secret_types(f"{header[:-2]}.{'madeup' * 2}.{'madeup' * 3}") == []
    assert scan_secret_types(
        "db://nobody:madeup@example.com and https://example.com:8080/a@b"
    ) == ["login"]
    assert scan_secret_types(
        f"-----BEGIN TEST PRIVATE KEY-----\n{'MadeUp' * 9}\n-----END TEST PRIVATE KEY-----"
    ) == ["pem"]


def test_redaction_merges_overlapping_secrets_using_code_point_offsets(spark):
    texts = [
        "😀 token = '" + "0f" * 9 + "' é﻿ AKIA" + "MADEUP" * 3 + "﻿.",
        "clean",
        None,
        "a" * 1_000_000,
    ]
    assert collect_by_doc_id(find_secrets(corpus(spark, texts)), "redacted") == {
        0: "😀 [ASSIGN]' é﻿ [ACCESS]﻿.",
        1: "clean",
        2: "",
        3: "[HEX]",
    }
