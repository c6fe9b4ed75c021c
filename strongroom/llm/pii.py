"""Finding personal data by scoring candidate spans with gradient-boosted trees.

Loose regular expressions propose spans, which may overlap. Trees score each one from its format and the words around
it, and a span is selected if its calibrated probability reaches the threshold of its kind. Well-formed e-mail
addresses, IPv4 addresses, card numbers and international phone numbers, the *base* spans, are selected in any case.

Proposing, scoring, selecting and redacting are SQL expressions over one row: no Python runs, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.literals import sql_literal
from strongroom.llm.boosted_trees import BoostedTrees, FeaturePatterns
from strongroom.llm.corpus import select_texts
from strongroom.llm.spans import let, running_max_ends, redacted, prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birth")

# Words that announce personal data of each kind, words that announce other numbers, and units.
_PII_CONTEXT_PATTERNS = {
    "email": "e?-?mail|contact|write|reach",
    "ip": "ip|host|client|login|logged|visitor|address",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|dial|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth": "born|birth|birthday|dob|geboren|naissance|nacimiento",
}
_NON_PII_CONTEXT_PATTERN = "order|invoice|isbn|serial|version|build|release|ticket|tracking|sku|part|model|total|published|updated"
_UNITS_PATTERN = "km|kg|m|bytes|eur|usd|euros|dollars|people|times|%|€"


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost matches of ``pattern`` that don't overlap.

    Attributes:
        needs: a cheap condition on the text, without which there is no match.
        base: the condition on a match, named ``value``, and its ``digits`` under which it is a base span.
    """

    kind: str
    pattern: str
    needs: str = "has_digit"
    base: str = "false"


def _rlike_sql(text: str, pattern: str) -> str:
    return f"{text} RLIKE {sql_literal(pattern)}"


def _passes_luhn(digits: str, shortest: int) -> str:
    weighted = "(digit, place) -> IF(place % 2 = 0, int(digit), int(digit) * 2 - IF(digit > '4', 9, 0))"
    total = f"aggregate(transform(split(reverse({digits}), ''), {weighted}), 0, (total, one) -> total + one)"
    return f"IF(length({digits}) BETWEEN {shortest} AND 19, {total} % 10 = 0, false)"


def _passes_mod_97(value: str) -> str:
    symbols = (
        f"split(replace(concat(substring({value}, 5), left({value}, 4)), ' '), '')"
    )
    step = "(rest, symbol) -> (rest * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97"
    return f"aggregate({symbols}, 0, {step}) = 1"


# Possessive repeats and the looks behind keep matching linear, and off the stack, on very long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        base="forall(split(value, '[.]'), part -> double(part) <= 255)",
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9]){11,}+", base=_passes_luhn("digits", 14)
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", base="length(digits) BETWEEN 10 AND 15"
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at | @ )[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,5}",
        _rlike_sql("text", r"[\[( ](?i:at[\])]|dot |@ )"),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])",
        "contains(text, ':')",
    ),
    CandidateGenerator(
        "phone", r"(?:\([0-9]{2,5}\)|(?<![0-9])[0-9]{2})(?:[ ./-]?[0-9]){5,10}(?![0-9])"
    ),
    CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "birth",
        r"(?<![0-9])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
    ),
)

# What the trees know of the candidate ``it``. The first features say which kind it is.
_FEATURES = (
    *(f"it.kind_no = {number}" for number in range(len(KINDS))),
    "least(length(it.digits), 20)",
    "least(regexp_count(it.value, '[0-9]+'), 8)",
    "least(length(regexp_extract(it.value, '^[0-9]*', 0)), 6)",
    *(f"contains(it.value, '{mark}')" for mark in (" ", "-", ".", "/", "(", "+", "::")),
    "startswith(it.value, '0')",
    _rlike_sql("it.value", r"(?i)[\[(]at|dot[ \])]"),
    _rlike_sql("it.value", "[A-Za-z]{2}$"),
    _rlike_sql("it.value", r"\p{XDigit}{4}:"),
    "it.base",
    _passes_luhn("it.digits", 12),
    f"IF(it.kind_no = {KINDS.index('iban')}, {_passes_mod_97('it.value')}, false)",
    _rlike_sql("it.before", r"(?:\w|[0-9][ .,/-])\z")
    + " OR "
    + _rlike_sql("it.after", r"^(?:\w|[ .,/-][0-9])"),
    " OR ".join(
        f"it.kind_no = {KINDS.index(kind)} AND "
        + _rlike_sql("it.before", rf"\b(?:{cues})\b[^0-9]*$")
        for kind, cues in _PII_CONTEXT_PATTERNS.items()
    ),
    _rlike_sql("it.before", rf"\b(?:{_NON_PII_CONTEXT_PATTERN})\b[^0-9]{{0,12}}$"),
    _rlike_sql("it.after", rf"^ ?(?:{_UNITS_PATTERN})(?!\w)"),
)


@dataclass(frozen=True)
class PiiModel:
    """The trees, and for each kind the probability from which a candidate is selected."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def train_pii_model(
    examples: DataFrame,
    precision: float = 0.95,
    trees: int = 20,
    depth: int = 4,
    max_patterns: int = 100_000,
) -> PiiModel:
    """Learn from annotated texts which candidates are personal data.

    A quarter of the texts is held out. It calibrates the probabilities, and sets each kind's threshold to the lowest
    one, from 0.5 up, at which the selected candidates have the wanted ``precision``. Without examples nothing but base
    spans is selected.

    Args:
        examples: ``text``, and ``spans`` with the ``kind``, ``start`` and ``end`` of all personal data in it.
        max_patterns: the bound on the training table. Of more distinct feature patterns the most frequent are used.
    """
    is_true = f"span -> span.start = it.start AND span.end = it.end AND span.kind = {_kind_name_sql('it.kind_no')}"
    described = f"struct({_feature_array_sql()} AS features, coalesce(exists(spans, {is_true}), false) AS personal)"
    candidates = examples.selectExpr(
        "xxhash64(text) % 4 = 0 AS held_out",
        f"inline(transform({_all_candidates_sql()}, it -> {described}))",
    )
    counted = candidates.groupBy("held_out", "features").agg(
        F.count_if("personal"), F.count("*").alias("count")
    )
    rows = (
        counted.orderBy(F.desc("count"), "held_out", "features")
        .limit(max_patterns)
        .collect()
    )
    table = np.array(
        [[*features, hits, count - hits, held] for held, features, hits, count in rows],
        np.int64,
    )
    table = table.reshape(-1, len(_FEATURES) + 3)
    patterns = FeaturePatterns(table[:, :-3], table[:, -3], table[:, -2])
    held = table[:, -1] == 1

    model = BoostedTrees.fit(patterns[~held], trees, depth).calibrated(patterns[held])
    of_kinds = (
        patterns[held & (patterns.features[:, number] == 1)]
        for number in range(len(KINDS))
    )
    return PiiModel(
        model,
        {
            kind: _threshold_for_precision(model, own, precision)
            for kind, own in zip(KINDS, of_kinds)
        },
    )


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """``doc_id``, ``spans`` and the ``redacted`` text for every row.

    A span has ``kind``, ``start``, ``end`` (code points, exclusive), ``base`` and ``probability``. Spans are ordered by
    start and then as :data:`KINDS` is. One that lies within another is left out, unless it is a base span; of equal
    ones the likelier stays.

    A null or empty text has no spans, and a long one is searched whole. Null and repeated ids pass through, other
    columns are ignored, and an empty table gives an empty result.
    """
    probability = let(model.trees.sql("features"), features=_feature_array_sql())
    # These fields sort a span before those that it contains, and the next ones as the result is ordered.
    scored = f"struct(it.start, -it.end AS back, NOT it.base AS added, -({probability}) AS doubt, it.kind_no, it.end)"
    by_start = "struct(it.start, it.kind_no, it.end, it.added, it.doubt)"
    thresholds = f"array({', '.join(sql_literal(float(model.thresholds[kind])) for kind in KINDS)})"
    outermost = (
        "(it, number) -> NOT it.added OR it.end > coalesce(get(reach, number - 1), 0)"
    )
    span = f"struct({_kind_name_sql('it.kind_no')} AS kind, it.start, it.end, NOT it.added AS base, -it.doubt AS probability)"
    spans = let(
        f"transform(sort_array(ordered), it -> {span})",
        scored=f"transform({_all_candidates_sql()}, it -> {scored})",
        chosen=f"sort_array(filter(scored, it -> NOT it.added OR -it.doubt >= {thresholds}[it.kind_no]))",
        reach=running_max_ends("chosen"),
        ordered=f"transform(filter(chosen, {outermost}), it -> {by_start})",
    )
    return (
        select_texts(docs)
        .withColumn("spans", F.expr(spans))
        .select("doc_id", "spans", redacted().alias("redacted"))
    )


def _threshold_for_precision(
    model: BoostedTrees, held_out: FeaturePatterns, precision: float
) -> float:
    chances = model.probabilities(held_out.features)
    for threshold in np.arange(0.5, 1, 0.01):
        selected = held_out[chances >= threshold]
        if (
            0
            < selected.positives.sum()
            >= precision * (selected.positives + selected.negatives).sum()
        ):
            return float(threshold)
    return float("inf")


def _all_candidates_sql() -> str:
    """All that the generators propose in ``text``, each with its ``value`` and the text ``before`` and ``after`` it."""
    return let(
        f"concat({', '.join(map(_generator_candidates_sql, CANDIDATE_GENERATORS))})",
        has_digit=_rlike_sql("text", "[0-9]"),
    )


def _generator_candidates_sql(generator: CandidateGenerator) -> str:
    """SQL gives no positions of matches, so they are added up from the lengths of the matches and the gaps."""
    pattern = sql_literal(generator.pattern)
    candidate = let(
        f"""struct(
            match_ends[number] - length(value) AS start, match_ends[number] AS end,
            {KINDS.index(generator.kind)} AS kind_no, {generator.base} AS base, value AS value, digits AS digits,
            lower(right(gaps[number], 40)) AS before, lower(left(gaps[number + 1], 12)) AS after
        )""",
        digits="regexp_replace(value, '[^0-9]', '')",
    )
    located = let(
        f"transform(found, (value, number) -> {candidate})",
        gaps=f"split(text, {pattern})",
        strides="transform(found, (value, number) -> length(gaps[number]) + length(value))",
        match_ends=prefix_scan("strides", "{} + {}"),
    )
    found = f"IF({generator.needs}, regexp_extract_all(text, {pattern}, 0), array())"
    return let(f"IF(size(found) > 0, {located}, array())", found=found)


def _feature_array_sql() -> str:
    return f"array({', '.join(f'CAST({feature} AS int)' for feature in _FEATURES)})"


def _kind_name_sql(number: str) -> str:
    return f"array({', '.join(map(sql_literal, KINDS))})[{number}]"
