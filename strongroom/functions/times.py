"""Date and time arithmetic on ``TIMESTAMP_NTZ`` columns.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` use the session time zone, which shifts
timestamps that fall on a daylight saving transition. These expressions are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.literals import as_column


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date."""
    return F.to_date(timestamp)


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(day_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(timestamp), "month")


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the interval from ``start`` to ``end``."""
    return as_column(end) - as_column(start)


def since_epoch(timestamp: Column | str) -> Column:
    """Return the interval since the Unix epoch."""
    return elapsed(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def interval_to_units(interval: Column, unit_seconds: float) -> Column:
    """Return the number of whole units of ``unit_seconds`` in an interval, as a bigint."""
    return F.call_function(
        "div", interval, F.expr(f"INTERVAL '{unit_seconds:.6f}' SECOND")
    )


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, truncating any fraction."""
    return interval_to_units(interval, 1)


def interval_to_microseconds(interval: Column) -> Column:
    """Convert an interval to microseconds."""
    return interval_to_units(interval, 1e-6)
