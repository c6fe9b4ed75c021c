"""Test that every job with a reference SQL query matches the result of running that query in DuckDB."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from strongroom import streaming
from strongroom.cli import JOBS
from strongroom.plans import analytics, ingest, mart, models, quality, vault, workflows
from strongroom.plans import sql as workflows_sql
from strongroom.plans.analytics import sql as analytics_sql
from strongroom.plans.ingest import sql as ingest_sql
from strongroom.plans.mart import sql as mart_sql
from strongroom.plans.quality import sql as quality_sql
from strongroom.plans.vault import sql as vault_sql
from strongroom.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql
from tests.settings import NO_BROADCAST_CONFIG, settings

STATEMENTS = {
    name: getattr(sql_module, name.upper())
    for package, sql_module in (
        (workflows, workflows_sql),
        (ingest, ingest_sql),
        (vault, vault_sql),
        (mart, mart_sql),
        (quality, quality_sql),
        (analytics, analytics_sql),
        (streaming, streaming_sql),
    )
    for name in package.__all__
    if hasattr(sql_module, name.upper())
}

SQL_WITHOUT_HASH_KEYS = {
    "load_h_currency": vault_sql.NEW_CURRENCIES,
    "load_s_currency_history": vault_sql.NEW_QUOTES,
    "load_h_accounts": vault_sql.NEW_ACCOUNTS,
    "load_l_transactions": vault_sql.NEW_LINKS,
    "load_s_transaction_details": vault_sql.NEW_DETAILS,
}


def check(spark, name: str, folder: str) -> None:
    result_df = JOBS[name](spark, folder)
    if name in SQL_WITHOUT_HASH_KEYS:
        result_df = result_df.drop(
            *(
                column
                for column in result_df.columns
                if column.endswith(("_pk", "_hashdiff"))
            )
        )
    assert_matches_sql(
        result_df, STATEMENTS.get(name) or SQL_WITHOUT_HASH_KEYS[name], folder
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, sample_data, awkward, empty) -> dict[str, Future]:
    """Run the selected comparisons concurrently on one dataset, since they mostly wait for Spark.

    Broadcast joins are disabled for the edge-case (``awkward``) dataset to exercise the large-table plans.
    """
    folder = {
        "sample": str(sample_data / "sf0.001"),
        "awkward": awkward,
        "empty": empty,
    }[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["outcomes"] == request.param]
    with settings(
        spark, NO_BROADCAST_CONFIG if folder == awkward else {}
    ), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                inheritable_thread_target(spark)(check), spark, name, folder
            )
            for name in job_names
        }


@pytest.mark.parametrize("name", [*STATEMENTS, *SQL_WITHOUT_HASH_KEYS])
def test_job_matches_reference_sql(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize(
    "name",
    sorted({*ingest.__all__, *analytics.__all__, *models.__all__} - set(STATEMENTS)),
)
def test_job_without_reference_sql_returns_no_rows_on_empty_input(spark, empty, name):
    assert JOBS[name](spark, empty).isEmpty()
