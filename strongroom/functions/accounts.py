"""Predicates that distinguish internal accounts from the external account placeholder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.model import EXTERNAL_ACCOUNT


def is_internal_account(column: str) -> Column:
    """Return a predicate that filters out nulls and the external account placeholder."""
    return F.col(column) != EXTERNAL_ACCOUNT


def has_internal_sender() -> Column:
    """Match transactions sent from internal accounts, the only ones the mart and transaction satellite count."""
    return is_internal_account("account_number_from")
