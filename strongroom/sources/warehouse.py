"""The warehouse directory, which stores the staging tables, the vault, the mart and all other job outputs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.literals import sql_literal
from strongroom.model import DECLARED_TABLES, STAGING_TABLES, VAULT_TABLES, TableSpec
from strongroom.sources.scratch import new_scratch_path
from strongroom.sources.storage import Folder
from strongroom.sources.tables import Manifest, Part, Table

log = logging.getLogger(__name__)

_MARKER_FILE = "_warehouse.json"
_VIEWS_DIR = "_views"


class Warehouse:
    """A catalog of the tables under ``root``. ``exports`` maps table names to the Parquet data that seeds them."""

    def __init__(self, root: Folder, exports: Mapping[str, Part]):
        self.spark = root.spark
        self.root = root
        self.exports = exports
        self._manifests: dict[str, Manifest] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        exports: str | None = None,
        adopt: Sequence[TableSpec] = DECLARED_TABLES,
    ) -> Warehouse:
        """Create a warehouse, optionally seeding the ``adopt`` tables from ``<table>.parquet`` under ``exports``."""
        export_parts = _find_exports(Folder(spark, exports), adopt) if exports else {}
        if exports and not export_parts:
            raise FileNotFoundError(f"{exports} holds no Parquet exports")
        return cls.draft(spark, location).establish(export_parts)

    @classmethod
    def draft(cls, spark: SparkSession, location: str) -> Warehouse:
        """Return an uncommitted warehouse, which others cannot open until :meth:`establish` is called."""
        root = Folder(spark, location)
        if root.has(_MARKER_FILE):
            raise FileExistsError(f"{location} is a warehouse already")
        return cls(root, {})

    def establish(self, exports: Mapping[str, Part]) -> Warehouse:
        """Atomically commit a draft warehouse, seeding its tables from ``exports``."""
        self.root.create_json(
            _MARKER_FILE,
            {"exports": {name: asdict(part) for name, part in exports.items()}},
        )
        return Warehouse(self.root, exports)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        adopt: Sequence[TableSpec] = DECLARED_TABLES,
    ) -> Warehouse:
        """Open a warehouse.

        A plain directory of ``<table>.parquet`` exports is treated as read-only. It opens as a scratch warehouse
        seeded from the exports of the ``adopt`` tables.
        """
        root = Folder(spark, location)
        if root.has(_MARKER_FILE):
            return cls(
                root,
                {
                    name: Part(**part)
                    for name, part in root.read_json(_MARKER_FILE)["exports"].items()
                },
            )
        if export_parts := _find_exports(root, adopt):
            return cls.trial(spark, export_parts)
        names = ", ".join(spec.name for spec in adopt)
        raise FileNotFoundError(
            f"{location} is not a warehouse and holds no Parquet export of {names}"
        )

    @classmethod
    def trial(
        cls, spark: SparkSession, exports: Mapping[str, Part] | None = None
    ) -> Warehouse:
        """Create a warehouse in the shared scratch directory, for runs with disposable output."""
        root = Folder(spark, new_scratch_path(spark, "warehouse"))
        log.info("trial run: any tables go to %s", root.location)
        return cls(root, exports or {})

    @classmethod
    def target(cls, spark: SparkSession, location: str | None) -> Warehouse:
        """Open or create the target warehouse for a load. Use a scratch warehouse if ``location`` is None."""
        if location is None:
            return cls.trial(spark)
        return (
            cls.open(spark, location)
            if Folder(spark, location).has(_MARKER_FILE)
            else cls.create(spark, location)
        )

    def table(self, spec: TableSpec | str) -> Table:
        """Return a table by spec or name. An undeclared table takes the schema of its last write."""
        if isinstance(spec, str):
            spec = next(
                (declared for declared in DECLARED_TABLES if declared.name == spec),
                TableSpec(spec),
            )
        return Table(self.root, spec, self.exports.get(spec.name), self._manifests)

    def table_names(self) -> list[str]:
        """Return the sorted names of the staging and vault tables, all other existing tables, and the views."""
        existing = [
            name for name in self.root.names("[a-z]*") if self.table(name).exists()
        ]
        views = self.root.names(f"{_VIEWS_DIR}/*")
        return sorted(
            {
                *existing,
                *views,
                *self.exports,
                *(spec.name for spec in STAGING_TABLES + VAULT_TABLES),
            }
        )

    def read(self, spec: TableSpec | str) -> DataFrame:
        """Read the current snapshot of a table. When given a name, a view with that name takes precedence."""
        if isinstance(spec, str) and (
            latest_file := self.root.last_name(f"{_VIEWS_DIR}/{spec}/*.json")
        ):
            view = self.root.read_json(f"{_VIEWS_DIR}/{spec}/{latest_file}")
            return self.spark.sql(
                view["query"],
                **{name: self.table(name).read() for name in view["tables"]},
            )
        return self.table(spec).read()

    def define_view(self, name: str, query: str, *tables: TableSpec) -> None:
        """Store a Spark SQL view, evaluated on every read. ``query`` refers to ``tables`` as ``{table_name}``."""
        version = len(self.root.names(f"{_VIEWS_DIR}/{name}/*.json")) + 1
        view = {"query": query, "tables": [spec.name for spec in tables]}
        self.root.create_json(f"{_VIEWS_DIR}/{name}/{version:010d}.json", view)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the table ``name`` with ``df``, and read it back."""
        return self.table(name).replace(df).read()

    def create_views(self) -> None:
        """Register the current snapshot of every table as a temporary view with the same name."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name)

    def row_count(self, name: str) -> DataFrame:
        """Return a single-row DataFrame with the ``table_name`` and current ``row_count`` of a table."""
        return self.read(name).selectExpr(
            f"{sql_literal(name)} AS table_name", "count(*) AS row_count"
        )


def read_tables(
    spark: SparkSession, location: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the current snapshots of several tables from a warehouse or an export directory."""
    warehouse = Warehouse.open(spark, location, specs)
    return [warehouse.read(spec) for spec in specs]


def read_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read the current snapshot of one table from a warehouse or an export directory."""
    return read_tables(spark, location, spec)[0]


def _find_exports(folder: Folder, specs: Sequence[TableSpec]) -> dict[str, Part]:
    """Find the tables' exports. Partitioned ones get their own layout, as later writes may partition differently."""
    pattern = "{" + ",".join(spec.name for spec in specs) + "}.parquet"
    layout = "export" if folder.last_name(f"{pattern}/*=*") else None
    return {
        name.removesuffix(".parquet"): Part(folder.resolve(name), layout)
        for name in folder.names(pattern)
    }
