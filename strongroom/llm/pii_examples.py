"""Synthetic sentences with and without PII, for bootstrapping a model when no annotated text is available."""

from __future__ import annotations

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Format placeholders: # is any digit, % a digit from 1 to 9, & a hex digit, ~ a word, and ?? the IBAN check digits.
# Formats labelled as PII unless the context indicates otherwise.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~.~@~.com",
        "~##@~.org",
        "~ [at] ~ [dot] com",
        "~(at)~.net",
        "~.~ at ~ dot org",
        "~ (at) ~ (dot) de",
    ),
    "ip": (
        "1##.%#.%.1##",
        "%#.1##.%#.%",
        "2001:&&&:&&&&::&&",
        "2a0&:&&&&:&&&:&&&&:&&&&:&&:&&&&:&&&&",
        "fe80::&&&&:&&",
    ),
    "phone": (
        "+1 (%##) 555-####",
        "+44 20 #### ####",
        "(%##) 555-####",
        "%##-555-####",
        "%##.555.####",
        "0% ## ## ## ##",
    ),
    "ssn": ("%##-##-####",),
    "iban": (
        "DE?? #### #### #### #### ##",
        "GB??WEST##############",
        "ES?? #### #### #### #### ####",
    ),
}

# Formats labelled as PII only when the context indicates it.
_AMBIGUOUS_FORMATS = {
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "4############",
    ),
    "phone": ("%##555####", "555-####", "0%# #######", "%## ### ###", "0%##/######"),
    "ssn": ("%########", "%## ## ####"),
    "birth": ("1#/0%/19##", "2#.0%.19##", "19##-0%-1#", "%/%/200#"),
}

# Formats never labelled as PII.
_NON_PII_FORMATS = (
    "%.%.%.%###",
    "%.##.9##.#",
    "978-%-##-######-#",
    "1#:3#:2#",
    "19##-20##",
    "% ### ### ### km",
    "%########.## EUR",
    "0.############",
    "~%#########~",
    "a&#########f&&&&&",
    "%# %# %# %# %# %# %# %#",
    "~ at ~.~",
    "~ at ~.##",
    "~@%.%#.#",
    "AB## #### ####",
)

_PII_PREFIXES = {
    "email": ("Write to", "E-mail:", "You can contact her at"),
    "ip": ("He logged in from", "Client IP", "The visitor's address was"),
    "card": ("My credit card is", "Visa", "Card number:"),
    "phone": ("Call me on", "Tel.", "Her mobile number is", "Fax:"),
    "ssn": ("SSN:", "His social security number is"),
    "iban": ("IBAN", "Please transfer it to my account"),
    "birth": ("She was born on", "Date of birth:", "DOB"),
}
_NON_PII_PREFIXES = (
    "Order number",
    "Invoice",
    "Serial no.",
    "Version",
    "Part",
    "Published",
    "The total came to",
)
_NEUTRAL_PREFIXES = ("", "See", "~ ~ ~", "It says ~,", "~ ~.")
_SUFFIXES = ("", ".", ", ~ ~", " ~ ~.", "\n~", " and ~")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences in the training schema, each with its ``text`` and PII ``spans``."""
    rng = random.Random(seed)
    sentences_json = json.dumps([_generate_sentence(rng) for _ in range(count)])
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(sentences_json), schema))
    )


def _generate_sentence(rng: random.Random) -> dict:
    formats_by_kind = rng.choice(
        [
            _UNAMBIGUOUS_FORMATS,
            _AMBIGUOUS_FORMATS,
            dict.fromkeys(_PII_PREFIXES, _NON_PII_FORMATS),
        ]
    )
    kind = rng.choice(list(formats_by_kind))
    prefixes = rng.choice([_PII_PREFIXES[kind], _NON_PII_PREFIXES, _NEUTRAL_PREFIXES])
    if formats_by_kind is _UNAMBIGUOUS_FORMATS:
        is_pii = prefixes is not _NON_PII_PREFIXES or kind in ("email", "iban")
    else:
        is_pii = (
            formats_by_kind is _AMBIGUOUS_FORMATS and prefixes is _PII_PREFIXES[kind]
        )
    prefix, value, suffix = (
        _filled(rng.choice(templates), rng)
        for templates in (prefixes, formats_by_kind[kind], _SUFFIXES)
    )
    prefix += " " * bool(prefix)
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if is_pii
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def _filled(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(
            {"#": string.digits, "%": string.digits[1:], "&": string.hexdigits[:16]}[
                match[0]
            ]
        )

    text = re.sub("[#%&~]", replace_placeholder, template)
    if "??" in text:
        numeric_iban = int(
            "".join(
                str(int(char, 36))
                for char in f"{text[4:]}{text[:2]}00".replace(" ", "")
            )
        )
        text = text.replace("??", f"{98 - numeric_iban % 97:02}")
    return text
