"""Loading of source files into staging, with a quarantine and a file register that accounts for every line.

Each file is read and parsed once. A single write partitions its lines by outcome, and the staging table
and the quarantine each commit their own partition. Reloading a file replaces the rows of its previous load.
"""

from __future__ import annotations

from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.money import exact_sum
from strongroom.functions.times import day_of
from strongroom.model import TableSpec
from strongroom.operators.sets import union_all
from strongroom.plans.ingest.lines import ACCEPTED, REJECTED, SKIPPED, validate_lines
from strongroom.session import run_concurrently
from strongroom.sources.deliveries import (
    RATE_FILE,
    TRANSACTION_FILES,
    Delivery,
    FileLayout,
    read_changed_files,
    read_delivery,
)
from strongroom.sources.parquet import WriteResult, create_literal_df, write_parquet
from strongroom.sources.warehouse import Warehouse

QUARANTINE = TableSpec(
    "quarantined_lines",
    {
        "source_file": "string",
        "line": "string",
        "reason": "string",
        "field_name": "string",
    },
    sliced_by="source_file",
)

FILE_REGISTER = TableSpec(
    "file_register",
    {
        "source_file": "string",
        "total_lines": "bigint",
        "skipped_lines": "bigint",
        "rejected_lines": "bigint",
        "accepted_lines": "bigint",
        "first_day": "date",
        "last_day": "date",
    },
    sliced_by="source_file",
)


@dataclass(frozen=True)
class ValidatedFiles:
    """The lines of the files in ``names``, validated and written but not yet committed to any table."""

    layout: FileLayout
    names: list[str]
    lines: WriteResult

    @property
    def accepted(self) -> WriteResult:
        """The rows for the staging table."""
        return self.lines.partition("outcome", ACCEPTED, self.layout.table.types)

    @property
    def rejected(self) -> WriteResult:
        """The rows for the quarantine table."""
        return self.lines.partition("outcome", REJECTED, QUARANTINE.types)

    def line_counts(self) -> DataFrame:
        """Return each file's line counts and date range for the file register, including empty files."""
        outcome = F.col("outcome")
        day = F.when(outcome == ACCEPTED, day_of(self.layout.time_field))
        lines = self.lines.read()
        if empty_files := set(self.names) - set(self.lines.metrics["names"]):
            lines = union_all(
                [
                    lines,
                    create_literal_df(
                        self.lines.spark, {"source_file": "string"}, zip(empty_files)
                    ),
                ]
            )
        return lines.groupBy("source_file").agg(
            F.count(outcome).alias("total_lines"),
            *(
                F.count_if(outcome == name).alias(f"{name}_lines")
                for name in (SKIPPED, REJECTED, ACCEPTED)
            ),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )


def validate_files(warehouse: Warehouse, delivery: Delivery) -> ValidatedFiles:
    """Validate and write a delivery without a shuffle. Nothing is committed to a table yet."""
    layout = delivery.layout
    write_result = write_parquet(
        warehouse.spark,
        validate_lines(delivery.lines, layout),
        warehouse.table(layout.table).new_folder(),
        ["outcome", "batch_no"] if layout.numbered else ["outcome"],
        names=F.collect_set("source_file"),
        **{
            outcome: F.count_if(F.col("outcome") == outcome)
            for outcome in (ACCEPTED, REJECTED)
        },
    )
    return ValidatedFiles(
        layout, sorted({*delivery.files, *write_result.metrics["names"]}), write_result
    )


def stage_deliveries(
    warehouse: Warehouse, *deliveries: Delivery
) -> list[ValidatedFiles]:
    """Load deliveries into staging, the quarantine and the file register.

    Nothing is committed unless every file could be read. The register is updated last, so any file it lists
    is fully loaded. A batch file replaces its batch; the rate file holds the full history and replaces all rates.
    Two file names for the same batch, in the deliveries or the register, raise an error.
    """
    validated = run_concurrently(
        warehouse.spark,
        *(partial(validate_files, warehouse, delivery) for delivery in deliveries),
    )
    registered = warehouse.table(FILE_REGISTER).manifest().notes
    for files in validated:
        files.layout.check_names(
            [name for name in registered if fnmatchcase(name, files.layout.glob)]
            + files.names
        )
    for files in validated:
        staging = warehouse.table(files.layout.table)
        if files.layout.numbered:
            staging.replace_slices(
                files.accepted, map(files.layout.number_in, files.names)
            )
        else:
            staging.replace(files.accepted)
        warehouse.table(QUARANTINE).replace_slices(files.rejected, files.names)
    line_counts = union_all(files.line_counts() for files in validated)
    fingerprints = {
        name: delivery.files.get(name)
        for delivery, files in zip(deliveries, validated)
        for name in files.names
    }
    warehouse.table(FILE_REGISTER).replace_slices(
        line_counts, list(fingerprints), **fingerprints
    )
    return validated


def stage_inbox(warehouse: Warehouse, inbox: str) -> None:
    """Stage the rate file and batch files in an inbox, skipping those unchanged since they were last staged."""
    registered = warehouse.table(FILE_REGISTER).manifest().notes
    changes = [
        read_changed_files(warehouse.spark, inbox, layout, registered)
        for layout in (RATE_FILE, TRANSACTION_FILES)
    ]
    if any(changes):
        stage_deliveries(warehouse, *filter(None, changes))


def control_totals(transactions: DataFrame) -> DataFrame:
    """Return the row count, distinct operation count and sum of amounts across currencies, per batch and day."""
    return transactions.groupBy(
        "batch_no", day_of("transaction_dt").alias("transaction_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("operation_id").alias("operations"),
        exact_sum("amount").alias("amount_sum"),
    )


def ingest_currencies(
    spark: SparkSession, inbox: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the rate file and return its accepted rows, including duplicates and conflicting quotes."""
    (files,) = stage_deliveries(
        Warehouse.target(spark, warehouse), read_delivery(spark, inbox, RATE_FILE)
    )
    return files.accepted.read()


def ingest_transactions(
    spark: SparkSession, inbox: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the batch files and return their accepted rows, each with its batch number."""
    (files,) = stage_deliveries(
        Warehouse.target(spark, warehouse),
        read_delivery(spark, inbox, TRANSACTION_FILES),
    )
    return files.accepted.read()


def ingest_quarantine(
    spark: SparkSession, inbox: str, warehouse: str | None = None
) -> DataFrame:
    """Stage all files and return the quarantine: each rejected line with its file, reason and failing field."""
    target = Warehouse.target(spark, warehouse)
    stage_inbox(target, inbox)
    return target.read(QUARANTINE)


def ingest_file_audit(
    spark: SparkSession, inbox: str, warehouse: str | None = None
) -> DataFrame:
    """Stage all files and return the file register: each file's line counts by outcome and its date range."""
    target = Warehouse.target(spark, warehouse)
    stage_inbox(target, inbox)
    return target.read(FILE_REGISTER)
