"""Helpers for building small test tables and input files. All accounts, operations and rates are synthetic."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from strongroom.model import (
    DECLARED_TABLES,
    S_TRANSACTION_DETAILS,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
)
from strongroom.sources.warehouse import Warehouse

PRIOR_LOAD_METADATA = (datetime(2022, 9, 1), "s3")

Report = namedtuple(
    "Report", "operation sender receiver code country status kind amount time batch"
)
Quote = namedtuple("Quote", "day code to rate")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,6)": pa.decimal128(10, 6),
}

# Exports from external systems omit the columns specific to this warehouse.
_EXCLUDED_EXPORT_COLUMNS = {
    STG_CURRENCIES.name: "source_file",
    S_TRANSACTION_DETAILS.name: "batch_no",
}
EXPORT_SCHEMAS = {
    **{
        spec.name: {
            column: dtype
            for column, dtype in spec.types.items()
            if column != _EXCLUDED_EXPORT_COLUMNS.get(spec.name)
        }
        for spec in DECLARED_TABLES
    },
    **dict.fromkeys(
        ["transaction_lines", "currency_lines"],
        {"source_file": "string", "line": "string"},
    ),
}


def op(number: int) -> str:
    """Return a deterministic operation UUID for the given number."""
    return f"00000000-0000-4000-a000-{number:012d}"


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def make_report(
    operation: int | None = 1,
    time: str | datetime | None = "2022-10-01 12:00",
    **overrides,
) -> Report:
    """Build a staging transaction row: a completed card payment in dollars, with ``overrides`` applied."""
    timestamp = at(time) if isinstance(time, str) else time
    defaults = Report(
        operation and op(operation),
        10,
        20,
        "101",
        "usa",
        "done",
        "card_payment",
        100,
        timestamp,
        1,
    )
    return defaults._replace(**overrides)


def make_quote(
    code: str | None,
    rate: str | None,
    to: str | None = "101",
    day: str | None = "2022-10-01",
) -> Quote:
    """Build a staging exchange rate row."""
    return Quote(day and date.fromisoformat(day), code, to, rate and Decimal(rate))


def to_csv_line(row: Report | Quote) -> str:
    """Serialize a row as a CSV line in its source file format."""
    values = (
        row[:-1] if isinstance(row, Report) else (row.code, row.to, row.day, row.rate)
    )
    return ",".join("" if value is None else str(value) for value in values)


def make_arrow_table(types: Mapping[str, str], rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a mapping of column names to Spark types."""
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in types.items()})
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], **types: str) -> DataFrame:
    """Create a DataFrame with the given column names and types."""
    return spark.createDataFrame(
        make_arrow_table(types, rows),
        ", ".join(f"{name} {dtype}" for name, dtype in types.items()),
    )


def write_exports(export_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a Parquet export of every table, leaving unspecified tables empty."""
    export_dir.mkdir(exist_ok=True)
    for name, types in EXPORT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(types, tables.pop(name, [])),
            export_dir / f"{name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(export_dir)


def make_warehouse(
    spark: SparkSession, base_dir: Path, **tables: Iterable[tuple]
) -> Warehouse:
    """Create a warehouse under ``base_dir``, seeded with the given rows."""
    return Warehouse.create(
        spark,
        str(base_dir / "warehouse"),
        write_exports(base_dir / "exports", **tables),
    )


def append_to_staging(warehouse: Warehouse, *reports: Report) -> None:
    """Append rows to the transaction staging table."""
    warehouse.table(STG_TRANSACTIONS).append(
        make_df(warehouse.spark, reports, **STG_TRANSACTIONS.types)
    )


def archive(inbox: Path, batch_no: int, reports: Iterable[Report]) -> None:
    """Add a Parquet part file with lines from one batch file to the inbox archive."""
    archive_dir = inbox / "transaction_lines.parquet"
    archive_dir.mkdir(parents=True, exist_ok=True)
    lines = [
        (f"transactions_batch_{batch_no}.csv", to_csv_line(row)) for row in reports
    ]
    part_file = archive_dir / f"{len(list(archive_dir.iterdir()))}.parquet"
    pq.write_table(
        make_arrow_table(EXPORT_SCHEMAS["transaction_lines"], lines), part_file
    )


def write_inbox_file(
    inbox: Path, name: str | int, lines: Iterable[str | Report | Quote]
) -> str:
    """Write a file to the inbox and return the inbox path. ``name`` is a file name or a batch number."""
    inbox.mkdir(exist_ok=True)
    text = "".join(
        f"{line if isinstance(line, str) else to_csv_line(line)}\n" for line in lines
    )
    (
        inbox / (name if isinstance(name, str) else f"transactions_batch_{name}.csv")
    ).write_text(text, encoding="utf-8")
    return str(inbox)


def write_rate_file(inbox: Path, lines: Iterable[str | Quote]) -> str:
    """Write the exchange rate file to the inbox and return the inbox path."""
    return write_inbox_file(inbox, "currencies_history.csv", lines)
