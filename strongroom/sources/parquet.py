"""Write a DataFrame to a new Parquet folder and read it back without schema inference."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.literals import Scalar, sql_literal
from strongroom.sources.storage import Folder, escape_glob

STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
"""Reader options that fail on corrupt or missing files, regardless of the session configuration."""


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def to_schema_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{_quote_identifier(column)} {data_type}"
        for column, data_type in schema.items()
    )


def create_literal_df(
    spark: SparkSession,
    schema: Mapping[str, str],
    rows: Iterable[Sequence[Scalar]] = (),
) -> DataFrame:
    """Create a small or empty DataFrame from literal rows, so that the optimizer knows its size."""
    values = ", ".join(f"({', '.join(map(sql_literal, row))})" for row in rows)
    source = values or f"({', '.join('NULL' for _ in schema)})"
    casts = (
        f"CAST(col{index} AS {schema[column]}) AS {_quote_identifier(column)}"
        for index, column in enumerate(schema, 1)
    )
    return spark.sql(
        f"SELECT {', '.join(casts)} FROM VALUES {source} WHERE {bool(values)}"
    )


def read_parquet(
    spark: SparkSession,
    schema: Mapping[str, str],
    paths: Sequence[str],
    partitioned: bool = True,
) -> DataFrame:
    """Read Parquet files or folders in a single scan.

    Args:
        partitioned: whether to derive partition columns from subfolder names. All paths must then share one layout.
    """
    if not paths:
        return create_literal_df(spark, schema)
    partition_options = {
        "ignoreInvalidPartitionPaths" if partitioned else "recursiveFileLookup": "true"
    }
    reader = spark.read.schema(to_schema_ddl(schema)).options(
        **partition_options, **STRICT_READ_OPTIONS
    )
    df = reader.parquet(*map(escape_glob, paths))
    return df.selectExpr(*map(_quote_identifier, schema)) if partitioned else df


def stream_parquet(
    folder: Folder, name: str, schema: Mapping[str, str], **options: str
) -> DataFrame:
    """Stream the Parquet dataset ``name``, which is either a single file or a folder to which files are added."""
    reader = folder.spark.readStream.schema(to_schema_ddl(schema)).options(
        **STRICT_READ_OPTIONS, **options
    )
    # Spark treats a plain path as a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{escape_glob(folder.location)}/{{{name}}}")


@dataclass(frozen=True)
class WriteResult:
    """The path, schema and metrics of a completed write."""

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    row_count: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read back the written rows."""
        return read_parquet(
            self.spark, self.types, [self.path] if self.row_count else []
        )

    def create_view(self, name: str) -> None:
        """Create or replace a persistent view over the written rows in the session's catalog."""
        source = _quote_identifier(escape_glob(self.path))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.{source}"
        )

    def partition(
        self, column: str, value: str | int, schema: Mapping[str, str]
    ) -> WriteResult:
        """Return the result for one top-level partition. Its row count comes from the metric named after ``value``."""
        return WriteResult(
            self.spark,
            f"{self.path}/{column}={value}",
            schema,
            self.metrics[str(value)],
        )


def write_parquet(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: str | None = None,
    **metrics: Column,
) -> WriteResult:
    """Write ``rows`` to a path that doesn't exist yet, computing the named aggregates in the same pass."""
    observation = Observation()
    aggregates = [
        F.expr("count(*) AS row_count"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]
    rows = rows.observe(observation, *aggregates)
    writer = (
        rows.sortWithinPartitions(*partition_by, sort_by) if sort_by else rows
    ).write
    writer.parquet(path, mode="errorifexists", partitionBy=list(partition_by) or None)
    observed = observation.get
    return WriteResult(
        spark, path, dict(rows.dtypes), observed.pop("row_count"), observed
    )
