"""Discover and read the delimited files that the payment system delivers to an inbox folder.

Executors read the files directly from the inbox, which may be an object store, and large files are split across
them. Alongside or instead of the files, an inbox may contain an archive: a Parquet dataset with one row
(``source_file``, ``line``) per line.

Batch and streaming jobs follow the same rules. They read the archive and every file that matches the naming pattern.
A name without a valid batch number is an error, as is a file that exists in both the inbox and its archive.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.literals import null_safe_isin
from strongroom.model import (
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    TRANSACTION_FIELDS,
    TableSpec,
)
from strongroom.operators.sets import union_all
from strongroom.sources.parquet import STRICT_READ_OPTIONS, read_parquet, stream_parquet
from strongroom.sources.storage import Folder, escape_glob

DELIMITER = ","

_LINE_SCHEMA = {"source_file": "string", "line": "string"}
_LINE_COLUMNS = ("_metadata.file_name AS source_file", "value AS line")
_FILE_PATH_COLUMN = "_metadata.file_path"
_MAX_BATCH_NO = 2**31 - 1


@dataclass(frozen=True)
class FileLayout:
    """The format and naming convention of one type of delivered file.

    Attributes:
        table: the target staging table, which declares the type of each field.
        fields: the field names in file order.
        time_field: the field that determines a record's date.
        glob: the file name, with '*' in place of the batch number if it has one.
        archive: the name of the Parquet archive for this file type.
    """

    table: TableSpec
    fields: tuple[str, ...]
    time_field: str
    glob: str
    archive: str

    @property
    def header(self) -> str:
        """The header line, which is optional and may appear anywhere in a file."""
        return DELIMITER.join(self.fields)

    @property
    def numbered(self) -> bool:
        """Whether the file names include a batch number."""
        return "*" in self.glob

    def name_pattern(self, batch_no: int | None = None) -> str:
        """Return a regex that matches any file name of this layout, or only that of the given batch."""
        number_pattern = "([0-9]+)" if batch_no is None else f"0*{batch_no}"
        return "^" + number_pattern.join(map(re.escape, self.glob.split("*"))) + "$"

    def number_in(self, name: str) -> int:
        """Parse the batch number from a file name."""
        if (
            not (match := re.match(self.name_pattern(), name))
            or int(match[1]) > _MAX_BATCH_NO
        ):
            raise ValueError(
                f"{name} is not named like {self.glob} with a number up to {_MAX_BATCH_NO}"
            )
        return int(match[1])

    def check_names(self, names: Iterable[str]) -> None:
        """Validate that each name has a unique batch number, since duplicates would overwrite each other."""
        names_by_batch: dict[int, str] = {}
        for name in names if self.numbered else ():
            if (
                existing_name := names_by_batch.setdefault(self.number_in(name), name)
            ) != name:
                raise ValueError(
                    f"{existing_name} and {name} are both batch {self.number_in(name)}"
                )

    def batch_no(self) -> Column:
        """Extract the batch number from the ``source_file`` column."""
        prefix, _, suffix = self.glob.partition("*")
        return F.substring_index(
            F.substr("source_file", F.lit(len(prefix) + 1)), suffix, 1
        ).try_cast("int")


TRANSACTION_FILES = FileLayout(
    table=STG_TRANSACTIONS,
    fields=TRANSACTION_FIELDS,
    time_field="transaction_dt",
    glob="transactions_batch_*.csv",
    archive="transaction_lines.parquet",
)

RATE_FILE = FileLayout(
    table=STG_CURRENCIES,
    fields=("currency_code", "currency_code_with", "date_update", "currency_with_div"),
    time_field="date_update",
    glob="currencies_history.csv",
    archive="currency_lines.parquet",
)


@dataclass(frozen=True)
class Delivery:
    """The raw lines of a set of files, as ``source_file`` and ``line`` columns, including empty lines.

    ``files`` maps the file names known without reading the lines to their fingerprints, where available. An
    empty file appears only in ``files``.
    """

    layout: FileLayout
    lines: DataFrame
    files: Mapping[str, str | None] = field(default_factory=dict)


def read_delivery(
    spark: SparkSession, inbox: str, layout: FileLayout, batch_no: int | None = None
) -> Delivery:
    """Read all inbox files of the given layout, or only the file for ``batch_no``."""
    folder = Folder(spark, inbox)
    pattern = layout.name_pattern(batch_no)
    files, archived = _discover_files(folder, layout)
    expected_name = (
        layout.glob if batch_no is None else layout.glob.replace("*", str(batch_no))
    )
    files = {
        name: fingerprint
        for name, fingerprint in files.items()
        if re.match(pattern, name)
    }
    if not files and archived is None:
        raise FileNotFoundError(
            f"{inbox} holds neither {expected_name} nor {layout.archive}"
        )
    if batch_no is not None and archived is not None:
        archived = archived.filter(F.col("source_file").rlike(pattern))
        if not files:
            return Delivery(layout, archived, {expected_name: None})
    return _build_delivery(folder, layout, files, archived)


def read_changed_files(
    spark: SparkSession, inbox: str, layout: FileLayout, staged: Mapping[str, str]
) -> Delivery | None:
    """Read the files whose fingerprints differ from those in ``staged``, if any. An archive is always read."""
    folder = Folder(spark, inbox)
    files, archived = _discover_files(folder, layout)
    if not files and archived is None:
        raise FileNotFoundError(
            f"{inbox} holds neither {layout.glob} nor {layout.archive}"
        )
    changed = {
        name: fingerprint
        for name, fingerprint in files.items()
        if staged.get(name) != fingerprint
    }
    return (
        _build_delivery(folder, layout, changed, archived)
        if changed or archived is not None
        else None
    )


def stream_lines(
    spark: SparkSession, inbox: str, layout: FileLayout, **options: str
) -> DataFrame:
    """Stream ``source_file`` and ``line`` from the files that arrive in the inbox and in its archive.

    ``piece`` is the path of the archive part file that contains the line, or null for lines from text files.
    """
    folder = Folder(spark, inbox)
    if not folder.has("."):
        raise FileNotFoundError(f"there is no folder {inbox}")
    _discover_files(folder, layout)
    text = spark.readStream.options(**STRICT_READ_OPTIONS, **options).text(
        f"{escape_glob(folder.location)}/{layout.glob}"
    )
    archived = stream_parquet(
        folder, layout.archive, _LINE_SCHEMA, **options
    ).selectExpr("*", f"{_FILE_PATH_COLUMN} AS piece")
    invalid_name_error = F.raise_error(
        F.concat("source_file", F.lit(" has no usable batch number"))
    )
    validated_name = F.when(F.isnull(layout.batch_no()), invalid_name_error).otherwise(
        F.col("source_file")
    )
    return union_all([text.selectExpr(*_LINE_COLUMNS), archived]).withColumn(
        "source_file", validated_name
    )


def read_micro_batch_delivery(
    lines: DataFrame, inbox: str, layout: FileLayout, staged: Mapping[str, str]
) -> Delivery | None:
    """Read the files in a :func:`stream_lines` micro-batch that are new or changed relative to ``staged``, if any.

    An archived file may span several part files. Its lines from the other parts are added, so the file is complete.
    """
    folder = Folder(lines.sparkSession, inbox)
    # Collects only one row per source file and archive part.
    file_parts = lines.select("source_file", "piece").distinct().collect()
    names, part_paths = {name for name, _ in file_parts}, {
        path for _, path in file_parts if path
    }
    if not names:
        return None
    files, archived = _discover_files(folder, layout, names)
    names -= {
        name for name, fingerprint in files.items() if staged.get(name) == fingerprint
    }
    if part_paths:
        other_parts = archived.selectExpr("*", f"{_FILE_PATH_COLUMN} AS piece").filter(
            ~null_safe_isin("piece", part_paths, "string")
        )
        lines = lines.union(other_parts)
    lines = lines.filter(null_safe_isin("source_file", names, "string")).drop("piece")
    return (
        Delivery(layout, lines, {name: files.get(name) for name in names})
        if names
        else None
    )


def _discover_files(
    folder: Folder, layout: FileLayout, names: Collection[str] = ()
) -> tuple[dict[str, str], DataFrame | None]:
    """Return the text files' fingerprints, optionally limited to ``names``, and the archive's lines if it exists."""
    files = folder.stamps(
        "{" + ",".join(map(escape_glob, names)) + "}" if names else layout.glob
    )
    layout.check_names(files)
    if not folder.has(layout.archive):
        return files, None
    archived = read_parquet(
        folder.spark, _LINE_SCHEMA, [folder.resolve(layout.archive)]
    )
    if files and (
        duplicate := archived.select("source_file")
        .filter(null_safe_isin("source_file", files, "string"))
        .first()
    ):
        raise ValueError(
            f"{duplicate.source_file} is both in {folder.location} and in its archive {layout.archive}"
        )
    return files, archived


def _build_delivery(
    folder: Folder,
    layout: FileLayout,
    files: Mapping[str, str],
    archived: DataFrame | None,
) -> Delivery:
    sources = [] if archived is None else [archived]
    if files:
        text = folder.spark.read.options(**STRICT_READ_OPTIONS).text(
            [escape_glob(folder.resolve(name)) for name in files]
        )
        sources.append(text.selectExpr(*_LINE_COLUMNS))
    return Delivery(layout, union_all(sources), files)
