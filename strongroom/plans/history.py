"""History tables that store the rows already processed by streaming and incremental jobs.

They are partitioned by ``month`` and have a ``day`` column. An increment covers only a few days, so partition pruning
limits reads to those months, and within them Parquet statistics skip the files of other days.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from strongroom.functions.literals import null_safe_isin
from strongroom.functions.times import day_of, month_of
from strongroom.model import TableSpec
from strongroom.operators.increments import find_new_rows
from strongroom.sources.parquet import WriteResult
from strongroom.sources.scratch import materialize
from strongroom.sources.tables import Table

MAX_PARTS = 64
"""Part count above which ``replace_days`` compacts a table."""


def history_table_spec(name: str, columns: Mapping[str, str]) -> TableSpec:
    """Build a history table spec with added ``day`` and ``month`` columns, partitioned by ``month``."""
    return TableSpec(
        name, {**columns, "day": "date", "month": "date"}, partitioned_by="month"
    )


def with_day_and_month(df: DataFrame, time: str = "transaction_dt") -> DataFrame:
    """Add ``day`` and ``month`` columns derived from the ``time`` column."""
    return df.withColumns({"day": day_of(time), "month": month_of(time)})


def collect_distinct_days(
    df: DataFrame, time: str = "transaction_dt"
) -> list[date | None]:
    """Collect the distinct dates of the ``time`` column, with None for null timestamps."""
    return [day for (day,) in df.select(day_of(time)).distinct().collect()]


def filter_by_days(history_df: DataFrame, days: Collection[date | None]) -> DataFrame:
    """Filter history rows to the given days."""
    months = {day and day.replace(day=1) for day in days}
    return history_df.filter(
        null_safe_isin("month", months, "date") & null_safe_isin("day", days, "date")
    )


def find_new_history_rows(df: DataFrame, history: Table) -> DataFrame:
    """Return the distinct rows that are not yet in ``history``.

    Duplicates share a timestamp, so only the days present in ``df`` are read from the history.
    """
    if not history.exists():
        return with_day_and_month(df.distinct())
    df = materialize(df).read()
    return with_day_and_month(
        find_new_rows(
            df, filter_by_days(history.read(), collect_distinct_days(df)), df.columns
        )
    )


def replace_days(
    table: Table, df: DataFrame, days: Collection[date | None], **notes: Any
) -> WriteResult:
    """Overwrite the given days of a table sliced by day, compacting as needed so that parts don't accumulate."""
    write_result = table.replace_slices(df, days, **notes)
    if len(table.manifest().parts) > MAX_PARTS:
        table.compact()
    return write_result
