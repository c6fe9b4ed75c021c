"""Status report transformations shared by multiple jobs. An operation has one report per status it reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.model import CHARGEBACK, DONE

# Sort key for deduplicating an operation's 'done' rows. The maximum is kept, so later corrections take precedence.
_PAYMENT_ORDER = (
    "batch_no",
    "transaction_dt",
    "amount",
    "account_number_from",
    "account_number_to",
    "currency_code",
)


def get_payments(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per completed operation with its accounts, currency, amount, time, batch and ``extra_columns``."""
    completed = transactions.filter(
        (F.col("status") == DONE) & F.isnotnull("operation_id")
    )
    latest_payment = F.max(F.struct(*_PAYMENT_ORDER, *extra_columns))
    return (
        completed.groupBy("operation_id")
        .agg(latest_payment.alias("payment"))
        .select("operation_id", "payment.*")
    )


def get_payments_with_chargebacks(transactions: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_payments` with a ``charged_back`` flag computed in the same aggregation."""
    status = F.col("status")
    latest_payment = F.max(F.when(status == DONE, F.struct(*_PAYMENT_ORDER)))
    return (
        transactions.filter(status.isin(DONE, CHARGEBACK) & F.isnotnull("operation_id"))
        .groupBy("operation_id")
        .agg(
            latest_payment.alias("payment"),
            F.bool_or(status == CHARGEBACK).alias("charged_back"),
        )
        .filter(F.isnotnull("payment"))
        .select("operation_id", "payment.*", "charged_back")
    )


def get_status_events(reports: DataFrame) -> DataFrame:
    """Select operation ID, status and timestamp as ``key``, ``state`` and ``time``, dropping rows with nulls."""
    return reports.selectExpr(
        "operation_id AS key", "status AS state", "transaction_dt AS time"
    ).dropna()
