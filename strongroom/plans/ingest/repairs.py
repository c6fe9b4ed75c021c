"""Staging corrections: batch replacement, rate upserts, deduplication and repair of malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.model import (
    QUOTE_KEY,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    TRANSACTION_FIELDS,
)
from strongroom.operators.sets import full_outer_join_all, union_all
from strongroom.plans.ingest.lines import ACCEPTED, validate_lines
from strongroom.plans.ingest.staging import (
    QUARANTINE,
    control_totals,
    stage_deliveries,
    stage_inbox,
    validate_files,
)
from strongroom.plans.quotes import RATES, upsert_rates
from strongroom.sources.deliveries import (
    DELIMITER,
    RATE_FILE,
    TRANSACTION_FILES,
    FileLayout,
    read_delivery,
)
from strongroom.sources.warehouse import Warehouse


def staging_replace_batch(
    spark: SparkSession, location: str, batch_no: int = 10, inbox: str | None = None
) -> DataFrame:
    """Replace one staged batch with a new export of its file, and return the staging control totals.

    The replacement neither reads nor rewrites other batches. If no line is accepted, the batch becomes
    empty. The file is read from ``inbox``, which defaults to ``location``.
    """
    warehouse = Warehouse.open(spark, location)
    stage_deliveries(
        warehouse, read_delivery(spark, inbox or location, TRANSACTION_FILES, batch_no)
    )
    return control_totals(warehouse.read(STG_TRANSACTIONS))


def merge_rates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming rates, returning one per currency pair and day with ``previous_rate`` and ``merge_action``.

    ``existing`` has the schema of the ``rates`` table. Incoming quotes with a null key or rate are dropped, and
    duplicate keys resolve to the maximum rate.
    """
    updates = incoming.select(
        *QUOTE_KEY, F.col("currency_with_div").alias("new_rate")
    ).dropna()
    joined = full_outer_join_all(
        [existing.withColumnRenamed("currency_with_div", "previous_rate"), updates],
        QUOTE_KEY,
    )
    action = (
        F.when(F.isnull("previous_rate"), "inserted")
        .when(F.isnull("new_rate"), "kept")
        .when(F.col("new_rate") == F.col("previous_rate"), "unchanged")
        .otherwise("updated")
    )
    rate = F.coalesce("new_rate", "previous_rate").alias("currency_with_div")
    return joined.select(
        *QUOTE_KEY, rate, "previous_rate", action.alias("merge_action"), "staged_rate"
    )


def rates_upsert(
    spark: SparkSession, location: str, inbox: str | None = None
) -> DataFrame:
    """Upsert a rate file into the ``rates`` table, and return the table with the merge action for each key.

    The table also tracks the staged rates, including those staged later, and the mart uses it for conversion when
    corrected rates are requested. The file is read from ``inbox``, which defaults to ``location``.
    """
    warehouse = Warehouse.open(spark, location)
    files = validate_files(
        warehouse, read_delivery(spark, inbox or location, RATE_FILE)
    )
    warehouse.table(QUARANTINE).replace_slices(files.rejected, files.names)
    rates = warehouse.table(RATES).pinned()
    existing = upsert_rates(warehouse.read(STG_CURRENCIES), rates.read())
    return (
        rates.replace(merge_rates(existing, files.accepted.read()))
        .read()
        .drop("staged_rate")
    )


def staging_deduplicate(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate transactions into ``stg_transactions_clean``, with each row's first batch and occurrence count."""
    warehouse = Warehouse.open(spark, location)
    grouped = warehouse.read(STG_TRANSACTIONS).groupBy(*TRANSACTION_FIELDS)
    deduplicated = grouped.agg(
        F.min("batch_no").alias("first_batch_no"), F.count("*").alias("copies")
    )
    return warehouse.publish("stg_transactions_clean", deduplicated)


def normalise_line(line: Column, layout: FileLayout) -> Column:
    """Fix unambiguous formatting errors in a line, or return null if it can't be split into the expected fields.

    The delimiter is the first of comma and semicolon that gives the expected field count. Each field is then
    unquoted, a literal NULL becomes empty, and a decimal comma becomes a decimal point.
    """
    field_types = [layout.table.columns[name] for name in layout.fields]
    candidate_splits = [_split_fields(line, DELIMITER), _split_fields(line, ";")]
    if field_types[-1].startswith("decimal"):
        candidate_splits.append(
            _split_fields(
                F.regexp_replace(line, r"(,[+-]?[0-9]+),([0-9]+)\z", "$1.$2"), DELIMITER
            )
        )
    fields = F.coalesce(
        *(
            F.when(F.size(split) == len(field_types), split)
            for split in candidate_splits
        )
    )
    is_decimal = F.lit([field_type.startswith("decimal") for field_type in field_types])
    return F.array_join(F.zip_with(fields, is_decimal, _normalise_field), DELIMITER)


def _split_fields(line: Column, delimiter: str) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)),
        F.lit(f'("[^"]*"|[^{delimiter}]*){delimiter}'),
        1,
    )


def _normalise_field(text: Column, is_decimal: Column) -> Column:
    unquoted = F.regexp_replace(text, r'\A(?:"([^"]*)"|NULL)\z', "$1")
    return F.when(is_decimal, F.translate(unquoted, ",", ".")).otherwise(unquoted)


def repairable_lines(quarantined: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the quarantined lines of one file layout whose normalised form, ``repaired_line``, passes validation."""
    lines = quarantined.filter(F.col("source_file").rlike(layout.name_pattern()))
    normalised = lines.withColumn(
        "repaired_line", normalise_line(F.col("line"), layout)
    )
    candidates = normalised.selectExpr(
        "source_file", "repaired_line AS line", "struct(*) AS proposal"
    )
    validated = validate_lines(candidates, layout, "proposal")
    return validated.select(
        F.inline(F.when(F.col("outcome") == ACCEPTED, F.array("proposal")))
    )


def quarantine_repair(
    spark: SparkSession, inbox: str, warehouse: str | None = None
) -> DataFrame:
    """Stage all files, and write a correction to ``repaired_lines`` for each rejected line with an unambiguous fix.

    The corrections are suggestions for the data provider. They reach staging only through a new export.
    """
    target = Warehouse.target(spark, warehouse)
    stage_inbox(target, inbox)
    repaired = union_all(
        repairable_lines(target.read(QUARANTINE), layout)
        for layout in (RATE_FILE, TRANSACTION_FILES)
    )
    return target.publish("repaired_lines", repaired)
