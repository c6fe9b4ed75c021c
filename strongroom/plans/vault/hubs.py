"""Account and currency hubs, which map each member's business key to a surrogate key.

A new member's surrogate key is the hash of its business key. Rows imported from another system have keys that can't
be recomputed, so members are always matched on business key, and stored keys are reused unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import surrogate_key
from strongroom.model import H_ACCOUNTS, H_CURRENCY
from strongroom.operators.increments import prefilter_stored_rows, find_new_rows
from strongroom.operators.joins import lookup_join


@dataclass(frozen=True)
class Hub:
    """The stored rows of a hub.

    Attributes:
        key: the surrogate key column, whose values are unique.
        business_key: the business key column, stored as a string.
        member_type: the data type of the business key in staging.
    """

    rows: DataFrame
    key: str
    business_key: str
    member_type: str

    def members(self) -> DataFrame:
        """Return ``member``, cast to its staging type, and ``key``. Values that don't round-trip the cast are dropped."""
        member_expr = f"try_cast({self.business_key} AS {self.member_type})"
        valid_df = self.rows.filter(
            f"CAST({member_expr} AS string) <=> {self.business_key}"
        )
        return valid_df.selectExpr(f"{member_expr} AS member", f"{self.key} AS key")

    def keys(self) -> DataFrame:
        """Return one ``key`` per ``member``, choosing the smallest if the member has duplicates."""
        return deduplicate_members(self.members())

    def new_rows(self, candidates: DataFrame, **aggregates: Column) -> DataFrame:
        """Return the surrogate key, business key and aggregates of each candidate ``member`` not yet in the hub.

        Null is a valid member. A hash that collides with a stored key is rehashed once.
        """
        new_members = find_new_rows(
            candidates, self.members(), ["member"], **aggregates
        )
        key = surrogate_key("member").alias("key")
        used_keys = prefilter_stored_rows(
            self.rows.selectExpr(f"{self.key} AS key", "true AS taken"),
            candidates.select(key),
            "key",
        )
        hashed = new_members.select("*", key).join(used_keys, "key", "left")
        return hashed.selectExpr(
            f"IF(taken, xxhash64(key), key) AS {self.key}",
            f"CAST(member AS string) AS {self.business_key}",
            *aggregates,
        )

    def resolve(
        self,
        df: DataFrame,
        key_column: str,
        output_column: str,
        key_source: DataFrame | None = None,
    ) -> DataFrame:
        """Look up the business key for ``key_column`` and add it as ``output_column``, or null if there is no match."""
        return lookup_join(
            df,
            key_column,
            self.rows.selectExpr(self.key, self.business_key),
            output_column,
            key_source,
        )


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Return the smallest ``key`` for each ``member``."""
    return members.groupBy("member").agg(F.min("key").alias("key"))


def build_account_hub(df: DataFrame) -> Hub:
    """Wrap the ``h_accounts`` rows in a :class:`Hub`."""
    return Hub(df, H_ACCOUNTS.primary_key, "account_id", "bigint")


def build_currency_hub(df: DataFrame) -> Hub:
    """Wrap the ``h_currency`` rows in a :class:`Hub`."""
    return Hub(df, H_CURRENCY.primary_key, "currency_code", "string")
