"""Validation of raw input lines against the schema of their staging table.

Spark's CSV reader can't do this: it drops empty lines, parses numbers and timestamps leniently, enforces no
length limits and doesn't report which field failed. So lines are read as text and split with column expressions.
There is no quote handling and no trimming, and an empty field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.fields import parse_field
from strongroom.sources.deliveries import DELIMITER, FileLayout

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


def validate_lines(
    lines: DataFrame, layout: FileLayout, *passthrough_columns: str
) -> DataFrame:
    """Parse each line and set its ``outcome``: headers and empty lines are skipped, the rest accepted or rejected.

    Returns:
        ``source_file``, ``outcome`` and the typed fields, with ``batch_no`` on the accepted lines of numbered
        files. A rejected line keeps its text in ``line``. Its ``reason`` is 'field_count'; or 'too_long' or
        'bad_value' for the first invalid field, given in ``field_name``; or else 'encoding', if it isn't valid
        UTF-8. ``passthrough_columns`` are included unchanged.
    """
    field_count = len(layout.fields)
    raw_fields = {
        name: F.get("texts", position) for position, name in enumerate(layout.fields)
    }
    parsed = lines.withColumn(
        "texts", F.split("line", DELIMITER, field_count + 1)
    ).withColumns(
        {
            name: parse_field(text, layout.table.columns[name])
            for name, text in raw_fields.items()
        }
    )

    has_all_fields = F.size("texts") == field_count
    failures = [
        F.when(F.isnull(name) & (text != ""), name) for name, text in raw_fields.items()
    ]
    outcome = (
        F.when(F.col("line").isin("", layout.header), SKIPPED)
        .when(
            has_all_fields & F.isnull("field_name") & F.is_valid_utf8("line"), ACCEPTED
        )
        .otherwise(REJECTED)
    )
    first_failure = F.when(has_all_fields, F.coalesce(*failures))
    validated = parsed.withColumn("field_name", first_failure).withColumn(
        "outcome", outcome
    )

    is_rejected = F.col("outcome") == REJECTED
    reason = (
        F.when(~has_all_fields, "field_count")
        .when(F.isnull("field_name"), "encoding")
        .when(F.col("field_name").isin(*layout.table.lengths), "too_long")
        .otherwise("bad_value")
    )
    batch_no = (
        [F.when(F.col("outcome") == ACCEPTED, layout.batch_no()).alias("batch_no")]
        if layout.numbered
        else []
    )
    return validated.select(
        "source_file",
        "outcome",
        *layout.fields,
        *batch_no,
        F.when(is_rejected, F.make_valid_utf8("line")).alias("line"),
        F.when(is_rejected, reason).alias("reason"),
        F.when(is_rejected, F.col("field_name")).alias("field_name"),
        *passthrough_columns,
    )


def accepted_rows(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the accepted lines in the schema of the staging table."""
    # Use a generator because a filter would be pushed below the projection and repeat the parsing for every field.
    row = F.when(F.col("outcome") == ACCEPTED, F.array(F.struct(*layout.table.columns)))
    return validate_lines(lines, layout).select(F.inline(row))
