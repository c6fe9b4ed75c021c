"""Graph analytics on completed payments between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.accounts import is_internal_account
from strongroom.model import DONE, EXTERNAL_ACCOUNT, STG_TRANSACTIONS
from strongroom.operators.graphs import connected_components, page_rank
from strongroom.sources.warehouse import read_table


def payment_edges(transactions_df: DataFrame) -> DataFrame:
    """Return a (``source``, ``target``) edge for each 'done' row between two different internal accounts."""
    completed_df = transactions_df.filter(F.col("status") == DONE)
    edges_df = completed_df.selectExpr(
        "account_number_from AS source", "account_number_to AS target"
    )
    return edges_df.filter(
        is_internal_account("source")
        & is_internal_account("target")
        & (F.col("source") != F.col("target"))
    )


def account_clusters(
    spark: SparkSession, location: str, transaction_type: str = "p2p_transfer"
) -> DataFrame:
    """Find the connected components of the completed-transfer graph. A cluster's id is its smallest account number."""
    transfers_df = read_table(spark, location, STG_TRANSACTIONS).filter(
        F.col("transaction_type") == transaction_type
    )
    return connected_components(payment_edges(transfers_df)).toDF(
        "account", "cluster_id", "cluster_size"
    )


def account_rank(spark: SparkSession, location: str, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank in the graph of completed payments. The scores sum to 1."""
    edges_df = payment_edges(read_table(spark, location, STG_TRANSACTIONS))
    return page_rank(edges_df, iterations, spare_node=EXTERNAL_ACCOUNT).toDF(
        "account", "payees", "score"
    )
