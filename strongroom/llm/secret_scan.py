"""Detect credentials using a keyword prefilter, regexes anchored at keyword hits, and checksum validation.

A single Aho-Corasick automaton searches for all rules' keywords at once, so extra rules add negligible cost on
typical text. A rule's regex runs only where one of its keywords starts. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.corpus import select_texts
from strongroom.llm.spans import redacted
from strongroom.llm.tasks import make_text_udf

# Alphabets of the two encodings used for token checksums.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

HEX_RUN = "0" * 16
"""A placeholder keyword that matches any sixteen lowercase hexadecimal digits."""

_HEX_AS_ZERO = bytes.maketrans(b"123456789abcdef", b"0" * 15)
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "base": pa.bool_()}
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        keywords: case-insensitive prefixes, one of which starts every match.
        pattern: a regex over ASCII text. Non-ASCII characters are replaced with ``?`` before matching.
        is_valid: validates a match, e.g. by checksum. Invalid matches are dropped and their text is not rescanned.
        base: whether this is a generic heuristic rule rather than a rule for a known token format.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    base: bool = False


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], _BASE62)


def _has_double_sha256(match: re.Match) -> bool:
    decoded = _decode_base_n(match[0], _BASE58).to_bytes(82, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _has_signed_header(match: re.Match) -> bool:
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(match["header"] + "=="))
    except (ValueError, RecursionError):
        return False


# Three generic rules, followed by rules for published token formats.
RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
        base=True,
    ),
    SecretRule(
        "access",
        ("AKIA",),
        r"AKIA[A-Z0-9]+",
        lambda match: len(match[0]) >= 18,
        base=True,
    ),
    SecretRule("hex", (HEX_RUN,), r"[0-9a-f]+", base=True),
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})",
        _has_crc32,
    ),
    SecretRule(
        "npm",
        ("npm_",),
        r"npm_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})",
        _has_crc32,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        _has_double_sha256,
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        r"(?<![\w-])(?P<header>eyJ[\w-]{8,})\.[\w-]{8,}\.[\w-]{16,}",
        _has_signed_header,
    ),
    SecretRule("slack", ("xoxb-", "xoxp-"), r"xox[bp]-[0-9]{8,13}-[A-Za-z0-9-]{16,}"),
    SecretRule("stripe", ("sk_live_", "rk_live_"), r"[sr]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("login", ("://",), r"://[^\s:/@]{1,64}:[^\s/@]{4,128}@"),
    SecretRule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}(-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan for secrets and return ``doc_id``, ``spans`` and the ``redacted`` text for every row.

    A span has ``kind``, ``start``, ``end`` (code points, exclusive) and ``base``. Each rule yields its leftmost
    non-overlapping matches. Spans are sorted by start, with ties broken by rule order.

    Null or empty texts have no spans, and long texts are not truncated. Null and duplicate ids pass through, other
    columns are ignored, and empty input produces an empty result.
    """
    scanner = SecretScanner(rules)
    scan_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(
            map(scanner.spans, texts.cast(pa.large_binary()).to_pylist()),
            pa.list_(_SPAN_TYPE),
        ),
        "array<struct<kind: string, start: int, end: int, base: boolean>>",
    )
    detections = select_texts(docs).withColumn("spans", scan_udf(F.col("text")))
    return detections.select("doc_id", "spans", redacted().alias("redacted"))


class SecretScanner:
    """Scans text using the rules' compiled regexes and a single automaton over all their keywords."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[keyword.lower()].append(rule_id)
        self._hex_users = rule_ids_by_keyword.pop(HEX_RUN, [])
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword) - 1, rule_ids))
        self._keywords.make_automaton()

    def spans(self, utf8: bytes) -> list[tuple[str, int, int, bool]]:
        """Return the spans of all secrets in one text."""
        ascii_bytes = utf8.decode(errors="replace").encode("ascii", "replace")
        hits = sorted(
            (start, rule_id)
            for start, rule_ids in self._hits(ascii_bytes)
            for rule_id in rule_ids
        )
        text = ascii_bytes.decode() if hits else ""
        last_match_end = [0] * len(self._rules)
        spans = []
        for start, rule_id in hits:
            if start >= last_match_end[rule_id] and (
                match := self._patterns[rule_id].match(text, start)
            ):
                last_match_end[rule_id], rule = match.end(), self._rules[rule_id]
                if rule.is_valid(match):
                    spans.append((rule.kind, start, match.end(), rule.base))
        return spans

    def _hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield the start offset and rule indices of each keyword hit. The input has one byte per code point."""
        if len(self._keywords):
            for last_index, (last_char_offset, rule_ids) in self._keywords.iter(
                ascii_bytes.lower().decode()
            ):
                yield last_index - last_char_offset, rule_ids
        normalised = ascii_bytes.translate(_HEX_AS_ZERO)
        hex_run = HEX_RUN.encode()
        start = normalised.find(hex_run)
        while start >= 0:
            yield start, self._hex_users
            start = normalised.find(hex_run, start + len(hex_run))
