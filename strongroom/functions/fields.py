"""Strict parsing of a delimited text field into its declared type.

Spark's casts are lenient: they trim spaces and accept '1e3', '2022-1-5' or a bare date as a timestamp. The
text is therefore validated against the regex for its type first; the cast then rejects out-of-range values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.model import max_length

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted text format for each declared type.
_TYPE_PATTERNS = {
    "uuid": r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}",
    "bigint": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


def parse_field(text: Column, declared_type: str) -> Column:
    """Parse ``text`` as the declared type, returning null if it is empty or invalid."""
    if length_limit := max_length(declared_type):
        return F.when(F.length(text).between(1, length_limit), text)
    pattern = _TYPE_PATTERNS[declared_type.partition("(")[0]]
    value = F.lower(text) if declared_type == "uuid" else text.try_cast(declared_type)
    return F.when(text.rlike(rf"\A{pattern}\z"), value)
