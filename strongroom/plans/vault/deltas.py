"""Compute the rows to insert into each vault table from the staged and stored rows.

The vault is append-only. Existing keys are skipped, even if their values differ; for a new key, every version is
inserted. Strings are compared exactly, and comparisons are null-safe unless a docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.accounts import has_internal_sender
from strongroom.functions.keys import surrogate_key
from strongroom.model import EXTERNAL_ACCOUNT, QUOTE_KEY, S_TRANSACTION_DETAILS
from strongroom.operators.increments import (
    pack_keys,
    prefilter_stored_rows,
    find_new_rows,
)
from strongroom.operators.joins import lookup_join, prepare_skew_join, skew_join
from strongroom.operators.sets import union_all
from strongroom.operators.skew import KeyCounts, with_accurate_size
from strongroom.plans.vault.hubs import (
    build_account_hub,
    build_currency_hub,
    deduplicate_members,
)

STATUS_KEY = S_TRANSACTION_DETAILS.business_key
STATUS_VALUE_COLUMNS = ("transaction_type", "amount", "country", "transaction_dt")


def new_currencies(rates: DataFrame, h_currency: DataFrame) -> DataFrame:
    """Return new hub rows for the currency codes on either side of a staged rate. Transaction codes are not loaded."""
    codes = rates.selectExpr(
        "explode(array(currency_code, currency_code_with)) AS member"
    )
    return build_currency_hub(h_currency).new_rows(codes)


def new_accounts(
    transactions: DataFrame, h_accounts: DataFrame, **reduced: Column
) -> DataFrame:
    """Return new hub rows for receivers and internal senders. Null and the placeholder are loaded only as receivers.

    Args:
        reduced: extra transaction columns, each mapped to the expression that aggregates it per account.
    """
    both_accounts = F.array("account_number_to", "account_number_from")
    accounts = F.when(has_internal_sender(), both_accounts).otherwise(
        F.array("account_number_to")
    )
    candidates = transactions.select(F.explode(accounts).alias("member"), *reduced)
    return build_account_hub(h_accounts).new_rows(candidates, **reduced)


def is_placeholder() -> Column:
    """Return a predicate that matches the account hub's placeholder row for external accounts."""
    return F.col("account_id") == str(EXTERNAL_ACCOUNT)


def new_quotes(
    rates: DataFrame, s_currency_history: DataFrame, h_currency: DataFrame
) -> DataFrame:
    """Return distinct staged quotes whose pair and date are not in the rate satellite. The hub must be up to date."""
    staged = pack_keys(rates.select(*QUOTE_KEY, "currency_with_div"), QUOTE_KEY)
    stored = pack_keys(
        resolve_stored_quotes(s_currency_history, h_currency), QUOTE_KEY
    ).select("_key")
    # The code lookups add no rows, so use the satellite's size estimate. The optimizer would multiply it by the hub's.
    anti_join = prepare_skew_join(staged, s_currency_history, "_key", "left_anti")
    new_rows = anti_join(stored).distinct().select("_key.*", "currency_with_div")
    hub_keys = build_currency_hub(h_currency).keys()
    new_rows = lookup_join(new_rows, "currency_code", hub_keys, "h_currency_pk", rates)
    new_rows = lookup_join(
        new_rows, "currency_code_with", hub_keys, "h_currency_with_pk", rates
    )
    return new_rows.select(
        surrogate_key(*QUOTE_KEY).alias("hk_currency_hashdiff"),
        "h_currency_pk",
        "h_currency_with_pk",
        *QUOTE_KEY,
        F.col("currency_with_div").alias("currency_code_div"),
    )


def resolve_stored_quotes(
    s_currency_history: DataFrame, h_currency: DataFrame
) -> DataFrame:
    """Convert the rate satellite to the staged rate schema by resolving hub keys to currency codes.

    A null key resolves to a null code. Orphaned rows, whose key is missing from the hub, are dropped.
    """
    members = h_currency.select("h_currency_pk", F.struct("currency_code"))
    quotes = lookup_join(s_currency_history, "h_currency_pk", members, "source")
    quotes = lookup_join(
        quotes, "h_currency_with_pk", members, "target", s_currency_history
    )
    return (
        quotes.filter("h_currency_pk IS NULL OR source IS NOT NULL")
        .filter("h_currency_with_pk IS NULL OR target IS NOT NULL")
        .selectExpr(
            "source.currency_code AS currency_code",
            "target.currency_code AS currency_code_with",
            "date_update",
            "currency_code_div AS currency_with_div",
        )
    )


def count_join_keys(transactions: DataFrame) -> KeyCounts:
    """Return the staged key counts for every join key used by the link and transaction satellite loads."""
    single_column_keys = (
        "operation_id",
        "account_number_from",
        "account_number_to",
        "currency_code",
    )
    return KeyCounts(transactions, STATUS_KEY, *zip(single_column_keys))


def new_links(
    transactions: DataFrame,
    l_transactions: DataFrame,
    h_accounts: DataFrame,
    h_currency: DataFrame,
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Return a link row, with hub keys, for each distinct sender, receiver and currency of a new operation.

    Both hubs must be up to date. An operation needs an ID and a sender that is in the hub, so the placeholder
    qualifies only after it has been loaded as a receiver. Codes missing from the currency hub are treated as null.
    """
    linkable = select_linkable_rows(transactions)
    counts = counts or count_join_keys(transactions)
    keyed = with_currency_key(linkable, h_currency, counts)
    links = find_new_rows(
        keyed, l_transactions, ["operation_id"], linkable, counts.of("operation_id")
    )
    return with_account_keys(links, h_accounts, counts).selectExpr(
        "operation_id",
        "h_account_from_pk",
        "h_account_to_pk",
        "h_currency_pk",
        "CAST(sender AS string) AS account_from",
        "CAST(receiver AS string) AS account_to",
        "currency_code",
    )


def select_linkable_rows(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``operation_id``, ``sender``, ``receiver`` and ``currency_code`` from rows with a non-null ID and sender."""
    return transactions.filter(
        "operation_id IS NOT NULL AND account_number_from IS NOT NULL"
    ).selectExpr(
        "operation_id",
        "account_number_from AS sender",
        "account_number_to AS receiver",
        "currency_code",
        *extra_columns,
    )


def with_currency_key(
    df: DataFrame, h_currency: DataFrame, counts: KeyCounts
) -> DataFrame:
    """Add ``h_currency_pk``. Currency codes missing from the hub are set to null."""
    hub_keys = build_currency_hub(h_currency).keys()
    keyed = lookup_join(
        df, "currency_code", hub_keys, "h_currency_pk", counts.of("currency_code")
    )
    return keyed.withColumn(
        "currency_code", F.expr("IF(h_currency_pk IS NULL, NULL, currency_code)")
    )


def with_account_keys(
    links: DataFrame, h_accounts: DataFrame, counts: KeyCounts
) -> DataFrame:
    """Add the sender and receiver hub keys, and drop rows with the placeholder sender unless it is in the hub.

    Only the placeholder and keys that can't be recomputed are looked up. A hub built by these loads has very few
    such keys, so the link is not shuffled by sender or receiver, regardless of the hub's size.
    """
    needs_lookup = (F.col("key") != surrogate_key("member")) | (
        F.col("member") == EXTERNAL_ACCOUNT
    )
    lookup_keys = with_accurate_size(
        deduplicate_members(
            build_account_hub(h_accounts).members().filter(needs_lookup)
        )
    )
    links = lookup_join(
        links, "sender", lookup_keys, "sender_key", counts.of("account_number_from")
    )
    links = lookup_join(
        links, "receiver", lookup_keys, "receiver_key", counts.of("account_number_to")
    )
    return links.filter(
        f"sender <> {EXTERNAL_ACCOUNT} OR sender_key IS NOT NULL"
    ).withColumns(
        {
            "h_account_from_pk": F.coalesce("sender_key", surrogate_key("sender")),
            "h_account_to_pk": F.when(
                F.isnotnull("receiver"),
                F.coalesce("receiver_key", surrogate_key("receiver")),
            ),
        }
    )


def new_details(
    transactions: DataFrame, satellite: DataFrame, counts: KeyCounts | None = None
) -> DataFrame:
    """Return the distinct versions of each operation status not yet in the satellite, for internal senders only."""
    versions = select_status_versions(transactions)
    status_counts = counts and counts.of(*STATUS_KEY)
    return with_status_hashdiff(
        find_new_rows(
            versions,
            satellite,
            STATUS_KEY,
            counted=status_counts,
            batch_no=F.min("batch_no"),
        )
    )


def changed_details(
    transactions: DataFrame, s_transaction_details: DataFrame
) -> DataFrame:
    """Like :func:`new_details`, but also return versions that have an existing key and new values.

    ``change_kind`` is 'correction' if the operation status is already in the satellite, otherwise 'new'. Corrections
    reuse the stored key. Stored and staged versions are compared in an aggregation, which avoids a many-to-many
    join on statuses with many versions.
    """
    staged = pack_keys(select_status_versions(transactions), STATUS_KEY)
    stored = prefilter_stored_rows(
        pack_keys(s_transaction_details, STATUS_KEY), staged, "_key"
    )
    stored_keys = stored.groupBy("_key").agg(
        F.min("hk_transaction_hashdiff").alias("stored_key")
    )
    versions = union_all(
        [staged, stored.selectExpr("_key", *STATUS_VALUE_COLUMNS, "true AS stored")]
    )
    new_versions = (
        skew_join(versions, stored_keys, "_key")
        .groupBy("_key", *STATUS_VALUE_COLUMNS, "stored_key")
        .agg(
            F.min("batch_no").alias("batch_no"),
            F.count("stored").alias("stored_copies"),
        )
        .filter("stored_copies = 0")
        .selectExpr("_key.*", *STATUS_VALUE_COLUMNS, "stored_key", "batch_no")
    )
    return new_versions.select(
        F.coalesce("stored_key", surrogate_key(*STATUS_KEY)).alias(
            "hk_transaction_hashdiff"
        ),
        *STATUS_KEY,
        *STATUS_VALUE_COLUMNS,
        F.expr("IF(stored_key IS NULL, 'new', 'correction') AS change_kind"),
        "batch_no",
    )


def select_status_versions(transactions: DataFrame) -> DataFrame:
    """Select the transaction satellite columns from rows with an internal sender."""
    return transactions.filter(has_internal_sender()).select(
        *STATUS_KEY, *STATUS_VALUE_COLUMNS, "batch_no"
    )


def with_status_hashdiff(versions: DataFrame) -> DataFrame:
    """Add ``hk_transaction_hashdiff`` as the first column."""
    return versions.select(
        surrogate_key(*STATUS_KEY).alias("hk_transaction_hashdiff"), "*"
    )
