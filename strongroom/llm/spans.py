"""SQL expressions over arrays of spans. Each is evaluated per row, in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.literals import sql_literal


def let(body: str, **bindings: str) -> str:
    """Wrap the SQL expression ``body`` in let-bindings, each of which may reference earlier ones.

    Each value is evaluated once. Spark would otherwise re-evaluate it for every element that a lambda processes.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_name: str, combine: str) -> str:
    """Build SQL for an inclusive prefix scan over an array of non-negative numbers, doubling the stride each step.

    Args:
        array_name: the name of the array.
        combine: an associative expression with two ``{}`` placeholders and identity 0, such as a sum.
    """
    steps = f"sequence(0, CAST(log2(greatest(size({array_name}), 1)) AS int))"
    lagged_total = "coalesce(get(totals, place - shiftleft(1, step)), 0)"
    updated_totals = (
        f"transform(totals, (total, place) -> {combine.format('total', lagged_total)})"
    )
    return f"aggregate({steps}, {array_name}, (totals, step) -> {updated_totals})"


def running_max_ends(spans: str) -> str:
    """Build SQL for the running maximum of the end offsets in an array of spans."""
    return let(
        prefix_scan("ends", "greatest({}, {})"),
        ends=f"transform({spans}, span -> span.end)",
    )


def redacted(text: str = "text", spans: str = "spans") -> Column:
    """Replace each span in the text with its kind, e.g. ``[EMAIL]``. Null texts stay null.

    Spans must be sorted by start, with offsets in code points. Overlapping spans are merged under the first one's kind.
    """

    def slice_text(start: str, end: str) -> str:
        # UTF-32 allows random access by code point. Prepending a BOM preserves a leading U+FEFF in the slice.
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    segment = f"concat({slice_text('covered[place]', 'span.start')}, '[', upper(span.kind), ']')"
    segments = f"transform({spans}, (span, place) -> IF(span.start < covered[place], '', {segment}))"
    suffix = slice_text("element_at(covered, -1)", f"length({text})")
    result = f"concat(array_join({segments}, ''), {suffix})"
    return F.expr(
        let(
            result,
            wide=f"encode({text}, 'UTF-32')",
            covered=f"concat(array(0), {running_max_ends(spans)})",
        )
    )


def span_summary(base_kinds: Sequence[str]) -> list[Column]:
    """Return summary columns for the ``spans`` array, whose elements have ``kind``, ``start``, ``end`` and ``base``.

    ``n_<kind>`` counts the base spans of each kind. ``base_sha256`` hashes the base spans, serialised as
    comma-separated ``kind:start:end`` entries. ``spans`` contains all spans in the same format.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = [
        f"CAST(size(filter(spans, span -> span.base AND span.kind = {sql_literal(kind)})) AS bigint) AS n_{kind}"
        for kind in base_kinds
    ]
    digest = (
        f"sha2({format_spans('filter(spans, span -> span.base)')}, 256) AS base_sha256"
    )
    return [
        F.expr(column)
        for column in (*counts, digest, f"{format_spans('spans')} AS spans")
    ]
