"""The warehouse model: two staging tables, a five-table Data Vault, and their declared constraints."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

EXTERNAL_ACCOUNT = -1
"""Sentinel account number for a party outside the payment system."""

USD_CURRENCY_CODE = "101"
"""Currency code of the US dollar, for jobs that use a fixed base currency."""

BASE_COUNTRY = "usa"
"""Country whose primary currency is the base currency, for jobs that infer it from the data."""

LOAD_SOURCE = "s3"
"""Default record source for vault rows."""

QUEUED = "queued"
DONE = "done"
DECLINED = "declined"
CHARGEBACK = "chargeback"


def max_length(declared_type: str) -> int | None:
    """Return the length limit of a ``varchar(n)`` type, or None for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", declared_type)
    return int(match[1]) if match else None


def spark_type(declared_type: str) -> str:
    """Return the Spark storage type for a declared type. Lengths are validated by jobs, not enforced by storage."""
    return (
        "string"
        if declared_type == "uuid" or max_length(declared_type)
        else declared_type
    )


@dataclass(frozen=True)
class TableSpec:
    """Schema, keys and storage layout of a warehouse table.

    Attributes:
        name: the table name, also used as its directory name.
        columns: declared type per column. If empty, the table uses the schema of its latest write.
        primary_key: the primary key column. It is validated by a data quality job, not enforced on write.
        business_key: the columns from which the primary key is derived, if it is a hash key.
        sliced_by: the column whose values identify the rows to replace in a selective overwrite.
        partitioned_by: the partition column, with one directory per value to allow partition pruning.
        sorted_by: the column by which rows are sorted within each file.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    primary_key: str | None = None
    business_key: tuple[str, ...] = ()
    sliced_by: str | None = None
    partitioned_by: str | None = None
    sorted_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """Spark type per column."""
        return {
            column: spark_type(declared_type)
            for column, declared_type in self.columns.items()
        }

    @property
    def lengths(self) -> dict[str, int]:
        """Maximum length, in characters, of each ``varchar`` column."""
        return {
            column: limit
            for column, declared_type in self.columns.items()
            if (limit := max_length(declared_type))
        }


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the primary key of ``parent``."""

    child: TableSpec
    column: str
    parent: TableSpec


STG_TRANSACTIONS = TableSpec(
    "stg_transactions",
    {
        "operation_id": "uuid",
        "account_number_from": "bigint",
        "account_number_to": "bigint",
        "currency_code": "varchar(3)",
        "country": "varchar(20)",
        "status": "varchar(20)",
        "transaction_type": "varchar(30)",
        "amount": "bigint",
        "transaction_dt": "timestamp_ntz",
        "batch_no": "int",
    },
    sliced_by="batch_no",
    partitioned_by="batch_no",
)

STG_GATEWAY_TRANSACTIONS = replace(STG_TRANSACTIONS, name="stg_gateway_transactions")
"""A second feed, from a gateway that assigns a new operation id to every attempt. It is not loaded into the vault."""

STG_CURRENCIES = TableSpec(
    "stg_currencies",
    {
        "date_update": "date",
        "currency_code": "varchar(3)",
        "currency_code_with": "varchar(3)",
        "currency_with_div": "decimal(10,6)",
        "source_file": "string",
    },
)

TRANSACTION_FIELDS = tuple(
    column for column in STG_TRANSACTIONS.columns if column != "batch_no"
)
"""Columns of a transaction status event, excluding the ingestion batch number."""

QUOTE_KEY = ("currency_code", "currency_code_with", "date_update")
"""Key of an exchange rate quote: an ordered currency pair and a date."""

_LOAD_METADATA_COLUMNS = {"load_dt": "timestamp_ntz", "load_src": "varchar(50)"}

H_CURRENCY = TableSpec(
    "h_currency",
    {
        "h_currency_pk": "bigint",
        "currency_code": "varchar(3)",
        **_LOAD_METADATA_COLUMNS,
    },
    primary_key="h_currency_pk",
    business_key=("currency_code",),
)

S_CURRENCY_HISTORY = TableSpec(
    "s_currency_history",
    {
        "hk_currency_hashdiff": "bigint",
        "h_currency_pk": "bigint",
        "h_currency_with_pk": "bigint",
        "currency_code_div": "decimal(10,6)",
        "date_update": "date",
        **_LOAD_METADATA_COLUMNS,
    },
    primary_key="hk_currency_hashdiff",
    business_key=("h_currency_pk", "h_currency_with_pk", "date_update"),
)

H_ACCOUNTS = TableSpec(
    "h_accounts",
    {"h_account_pk": "bigint", "account_id": "varchar(255)", **_LOAD_METADATA_COLUMNS},
    primary_key="h_account_pk",
    business_key=("account_id",),
)

L_TRANSACTIONS = TableSpec(
    "l_transactions",
    {
        "operation_id": "uuid",
        "h_account_from_pk": "bigint",
        "h_account_to_pk": "bigint",
        "h_currency_pk": "bigint",
        **_LOAD_METADATA_COLUMNS,
    },
    primary_key="operation_id",
)

# batch_no identifies the batch that first loaded a version. It is null for rows imported from an export.
S_TRANSACTION_DETAILS = TableSpec(
    "s_transaction_details",
    {
        "hk_transaction_hashdiff": "bigint",
        "operation_id": "uuid",
        "transaction_type": "varchar(50)",
        "amount": "bigint",
        "country": "varchar(100)",
        "status": "varchar(50)",
        "transaction_dt": "timestamp_ntz",
        **_LOAD_METADATA_COLUMNS,
        "batch_no": "int",
    },
    primary_key="hk_transaction_hashdiff",
    business_key=("operation_id", "status"),
)

STAGING_TABLES = (STG_CURRENCIES, STG_TRANSACTIONS)

VAULT_TABLES = (
    H_CURRENCY,
    S_CURRENCY_HISTORY,
    H_ACCOUNTS,
    L_TRANSACTIONS,
    S_TRANSACTION_DETAILS,
)
"""Vault tables in load order: each hub precedes the tables that reference it."""

DECLARED_TABLES = (*STAGING_TABLES, *VAULT_TABLES, STG_GATEWAY_TRANSACTIONS)
"""Tables that can be imported into a warehouse from exports."""

FOREIGN_KEYS = (
    ForeignKey(L_TRANSACTIONS, "h_account_from_pk", H_ACCOUNTS),
    ForeignKey(L_TRANSACTIONS, "h_account_to_pk", H_ACCOUNTS),
    ForeignKey(L_TRANSACTIONS, "h_currency_pk", H_CURRENCY),
    ForeignKey(S_TRANSACTION_DETAILS, "operation_id", L_TRANSACTIONS),
    ForeignKey(S_CURRENCY_HISTORY, "h_currency_pk", H_CURRENCY),
    ForeignKey(S_CURRENCY_HISTORY, "h_currency_with_pk", H_CURRENCY),
)
