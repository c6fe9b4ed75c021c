"""Python values as Spark literals. Lists are sent to the JVM as one SQL string instead of value by value."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float | date | datetime | None


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sql_literal(value: Scalar) -> str:
    """Format a Python value as a Spark SQL literal. Datetimes become ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS string)"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"CAST('{float(value)!r}' AS double)"
    return str(int(value))


def moment(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret the value in the machine's local time zone."""
    return F.expr(sql_literal(value))


def null_safe_isin(column: str, values: Iterable[Scalar], data_type: str) -> Column:
    """Build a null-safe ``IN`` predicate: null matches null, and the result is never null."""
    values = list(values)
    in_list = ", ".join(
        f"CAST({sql_literal(value)} AS {data_type})"
        for value in values
        if value is not None
    )
    conditions = (
        [f"({column} IS NOT NULL AND {column} IN ({in_list}))"] if in_list else []
    )
    if None in values:
        conditions.append(f"{column} IS NULL")
    return F.expr(" OR ".join(conditions) or "false")
