"""Checks for the primary key, foreign key and length constraints declared in the model.

Each check writes its violations to a table and returns a summary with one row per constraint, passed or failed.
The expensive query runs only once: the summary is built from the written violations and simple table scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.model import (
    FOREIGN_KEYS,
    STAGING_TABLES,
    VAULT_TABLES,
    ForeignKey,
    TableSpec,
)
from strongroom.operators.joins import skew_join
from strongroom.operators.sets import full_outer_join_all, union_all
from strongroom.sources.warehouse import Warehouse

_ROW_JSON_EXPR = "to_json(struct(*), map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')) AS row_json"


def find_primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each null or duplicate ``key_value`` with its row count in ``key_rows``."""
    keys = (
        df.groupBy(F.col(spec.primary_key).alias("key"))
        .count()
        .filter("key IS NULL OR count > 1")
    )
    return keys.selectExpr(
        f"'{spec.name}' AS table_name",
        "CAST(key AS string) AS key_value",
        "count AS key_rows",
    )


def dq_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count null and duplicate primary keys in each vault table, and write the keys to ``dq_bad_keys``."""
    warehouse = Warehouse.open(spark, location)
    violations = union_all(
        find_primary_key_violations(warehouse.read(spec), spec) for spec in VAULT_TABLES
    )
    bad_keys = warehouse.publish("dq_bad_keys", violations)
    violation_counts = bad_keys.groupBy("table_name").agg(
        F.expr("sum(key_rows) FILTER (WHERE key_value IS NULL) AS null_keys"),
        F.expr("count(key_value) AS repeated_keys"),
        F.expr(
            "sum(key_rows - 1) FILTER (WHERE key_value IS NOT NULL) AS surplus_rows"
        ),
    )
    row_counts = union_all(warehouse.row_count(spec.name) for spec in VAULT_TABLES)
    summary = row_counts.join(violation_counts, "table_name", "left").fillna(0)
    return summary.withColumn("passed", F.expr("null_keys = 0 AND repeated_keys = 0"))


def count_ambiguous_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count distinct keys and one-to-many mappings, returning one row for hash keys and one for business keys."""
    pairs = df.select(
        F.col(spec.primary_key).alias("hash_key"),
        F.struct(*spec.business_key).alias("business_key"),
    )
    counts = (
        pairs.distinct()
        .groupBy(key)
        .count()
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"count(*) AS {key}s",
            f"count_if(count > 1) AS {metric_name}",
        )
        for key, metric_name in (
            ("hash_key", "shared_hash_keys"),
            ("business_key", "split_business_keys"),
        )
    )
    return union_all(counts)


def dq_key_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Count, per table, hash keys shared by multiple business keys and business keys with multiple hash keys.

    Collisions of 64-bit hashes are expected at billions of rows. The loads never assume that hashes are
    unique, but queries that join on them do; run ``vault_rekey`` to resolve collisions.
    """
    warehouse = Warehouse.open(spark, location)
    specs = [spec for spec in VAULT_TABLES if spec.business_key]
    return full_outer_join_all(
        [count_ambiguous_keys(warehouse.read(spec), spec) for spec in specs],
        ["table_name"],
    )


def find_orphan_rows(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return child rows whose non-null foreign key isn't in the parent, as JSON with the ``missing_key``."""
    parent_keys = parent.select(F.col(fk.parent.primary_key).alias(fk.column))
    orphans = skew_join(
        child.filter(F.isnotnull(fk.column)), parent_keys, fk.column, "left_anti"
    )
    return orphans.selectExpr(
        *_foreign_key_label_exprs(fk),
        f"CAST({fk.column} AS string) AS missing_key",
        _ROW_JSON_EXPR,
    )


def dq_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count orphan rows for each foreign key in the vault, and write the rows to ``dq_orphans``."""
    warehouse = Warehouse.open(spark, location)
    tables = {spec.name: warehouse.read(spec) for spec in VAULT_TABLES}
    orphans = union_all(
        find_orphan_rows(tables[fk.child.name], tables[fk.parent.name], fk)
        for fk in FOREIGN_KEYS
    )
    group_columns = ["child_table", "child_column", "parent_table"]
    orphan_counts = (
        warehouse.publish("dq_orphans", orphans)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("orphan_rows"),
            F.count_distinct("missing_key").alias("orphan_keys"),
        )
    )
    row_counts = union_all(
        tables[fk.child.name].selectExpr(
            *_foreign_key_label_exprs(fk),
            "count(*) AS child_rows",
            f"count_if({fk.column} IS NULL) AS null_rows",
        )
        for fk in FOREIGN_KEYS
    )
    return full_outer_join_all([row_counts, orphan_counts], group_columns).fillna(0)


def _foreign_key_label_exprs(fk: ForeignKey) -> list[str]:
    return [
        f"'{fk.child.name}' AS child_table",
        f"'{fk.column}' AS child_column",
        f"'{fk.parent.name}' AS parent_table",
    ]


def find_length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows with a string that exceeds its declared length, as JSON with the violating column names."""
    checks = ", ".join(
        f"IF(length({column}) > {limit}, '{column}', NULL)"
        for column, limit in spec.lengths.items()
    )
    violations = df.filter(f"coalesce({checks}) IS NOT NULL")
    return violations.selectExpr(
        f"'{spec.name}' AS table_name",
        f"concat_ws(',', {checks}) AS column_names",
        _ROW_JSON_EXPR,
    )


def dq_lengths(spark: SparkSession, location: str) -> DataFrame:
    """Validate string column lengths in staging and the vault, and write violating rows to ``dq_over_long``."""
    warehouse = Warehouse.open(spark, location)
    tables = [(warehouse.read(spec), spec) for spec in STAGING_TABLES + VAULT_TABLES]
    warehouse.publish(
        "dq_over_long",
        union_all(find_length_violations(df, spec) for df, spec in tables),
    )
    return union_all(
        df.select(
            F.inline(
                F.array(*(_length_summary(spec, column) for column in spec.lengths))
            )
        )
        for df, spec in tables
    )


def _length_summary(spec: TableSpec, column: str) -> Column:
    limit = spec.lengths[column]
    return F.expr(
        f"struct('{spec.name}' AS table_name, '{column}' AS column_name, {limit} AS max_allowed,"
        f" max(length({column})) AS longest, count_if(length({column}) > {limit}) AS too_long_rows)"
    )
