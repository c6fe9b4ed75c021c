"""Versioned Parquet tables with atomic, manifest-based commits.

Plain Parquet has no transactions: a failed append can leave partial data, and a failed overwrite leaves
none. Each change is therefore written to a new directory, which becomes visible once a small versioned manifest
lists it among the table's parts. Files are never overwritten or deleted, so a DataFrame keeps the snapshot
it was read from. Concurrency is optimistic: if two writers start from the same version, the second commit fails.
"""

from __future__ import annotations

import copy
import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame

from strongroom.functions.literals import Scalar, null_safe_isin
from strongroom.model import TableSpec
from strongroom.sources.parquet import WriteResult, read_parquet, write_parquet
from strongroom.sources.storage import Folder

log = logging.getLogger(__name__)

PARTS_PER_FOLD = 8
SMALL_PART_ROWS = 100_000_000
"""``PARTS_PER_FOLD`` consecutive parts are compacted into one if each has fewer than ``SMALL_PART_ROWS`` rows."""


@dataclass(frozen=True)
class Part:
    """A directory of data files that belongs to a table.

    ``version`` is the table version that added it. ``holds`` lists the slices (logical partitions) it was written
    for, if any, and ``hidden`` the slices that have since been overwritten. ``folds`` is the compaction level of a
    small part (how many times its rows have been compacted), or None if the part is exempt from tiered compaction.
    """

    path: str
    partitioned_by: str | None = None
    version: int = 0
    holds: list[str | None] | None = None
    hidden: list[str | None] = field(default_factory=list)
    folds: int | None = None

    def may_show(self, value: str | None) -> bool:
        """Return whether this part may contain visible rows for the given slice."""
        return (self.holds is None or value in self.holds) and value not in self.hidden


@dataclass(frozen=True)
class Manifest:
    """The metadata of one table version.

    Attributes:
        notes: custom metadata committed atomically with the data, such as load progress.
    """

    version: int
    types: Mapping[str, str]
    sliced_by: str | None
    parts: list[Part]
    notes: Mapping[str, Any]

    def after(self, version: int) -> Manifest:
        """Return a copy limited to parts with rows added after ``version``. Compacted parts may include older rows."""
        return replace(
            self, parts=[part for part in self.parts if part.version > version]
        )

    def slices(self) -> list[str | None]:
        """Return the slices each part was written for, excluding those that have since been overwritten."""
        return [
            value
            for part in self.parts
            for value in part.holds or ()
            if value not in part.hidden
        ]


class Table:
    """A table under ``root``, optionally seeded from a Parquet export that is read in place and must not change.

    ``manifest_cache`` stores the latest manifest seen for each table under ``root``.
    """

    def __init__(
        self,
        root: Folder,
        spec: TableSpec,
        export: Part | None = None,
        manifest_cache: dict | None = None,
    ):
        self.root = root
        self.spec = spec
        self._export = export
        self._known: dict[str, Manifest] = (
            {} if manifest_cache is None else manifest_cache
        )
        self._is_pinned = False

    def manifest(self) -> Manifest:
        """Return the current manifest. Manifests are listed once; later calls only probe for the next version."""
        cached = self._known.get(self.spec.name)
        if self._is_pinned:
            return cached
        if cached is None or (
            cached.version and not self.root.has(self._manifest_file(cached.version))
        ):
            latest_file = self.root.last_name(f"{self.spec.name}/_manifests/*.json")
            version = int(latest_file.removesuffix(".json")) if latest_file else 0
        else:
            version = cached.version
            while self.root.has(self._manifest_file(version + 1)):
                version += 1
        if cached is None or cached.version != version:
            cached = self._known[self.spec.name] = self._read_manifest(version)
        return cached

    def pinned(self) -> Table:
        """Return a copy of the table pinned to its current version, for read-modify-write operations.

        Commits by other writers are not visible, and committing fails if there have been any.
        """
        table = copy.copy(self)
        table._known, table._is_pinned = {self.spec.name: self.manifest()}, True
        return table

    def exists(self) -> bool:
        """Return whether the table has a committed version or is seeded from an export."""
        return bool(self._export or self.manifest().version)

    def read(self, manifest: Manifest | None = None) -> DataFrame:
        """Read the current snapshot, or that of ``manifest``. A declared table that was never written is empty."""
        manifest = manifest or self.manifest()
        if not manifest.types:
            raise FileNotFoundError(
                f"table {self.spec.name} was never written in {self.root.location}"
            )
        scan_groups = defaultdict(list)
        for part in manifest.parts:
            scan_groups[tuple(part.hidden), part.partitioned_by].append(
                self.root.resolve(part.path)
            )
        scans = []
        for (hidden, partitioned_by), paths in (
            scan_groups or {((), None): []}
        ).items():
            scan = read_parquet(
                self.root.spark,
                manifest.types,
                paths,
                partitioned=partitioned_by is not None,
            )
            if hidden:
                scan = scan.filter(
                    ~null_safe_isin(
                        manifest.sliced_by, hidden, manifest.types[manifest.sliced_by]
                    )
                )
            scans.append(scan)
        return reduce(DataFrame.union, scans)

    def in_slices(self, slices: Iterable[Scalar]) -> Column:
        """Build a null-safe predicate that matches rows in the given slices."""
        return null_safe_isin(
            self.spec.sliced_by, slices, self.spec.types[self.spec.sliced_by]
        )

    def new_folder(self) -> str:
        """Return a unique output path for one write."""
        return self.root.resolve(f"{self.spec.name}/{uuid.uuid4().hex}")

    def write(self, df: DataFrame, **metrics: Column) -> WriteResult:
        """Write ``df`` without committing it, and compute the named aggregates over its rows.

        Undeclared columns are stored too. They can be read from the returned result, but not from the table.
        """
        actual_types = dict(df.dtypes)
        if mismatches := {
            column: dtype
            for column, dtype in self.spec.types.items()
            if actual_types.get(column) != dtype
        }:
            raise ValueError(
                f"rows for {self.spec.name} lack these columns or types: {mismatches}"
            )
        partition_by = [self.spec.partitioned_by] if self.spec.partitioned_by else []
        return write_parquet(
            self.root.spark,
            df,
            self.new_folder(),
            partition_by,
            self.spec.sorted_by,
            **metrics,
        )

    def append(self, rows: DataFrame | WriteResult, **metadata: Any) -> WriteResult:
        """Atomically append rows."""
        current = self.manifest()
        return self._publish(current, current.parts, rows, metadata)

    def replace(self, rows: DataFrame | WriteResult, **metadata: Any) -> WriteResult:
        """Atomically overwrite the table. Readers see the previous version until the commit."""
        return self._publish(self.manifest(), [], rows, metadata)

    def replace_slices(
        self, rows: DataFrame | WriteResult, slices: Iterable[Scalar], **metadata: Any
    ) -> WriteResult:
        """Overwrite the given slices with ``rows``, which must belong to them. No other slice is rewritten."""
        current = self.manifest()
        target_slices = list(
            dict.fromkeys(None if value is None else str(value) for value in slices)
        )
        retained_parts = []
        for part in current.parts:
            overwritten = [
                value
                for value in target_slices
                if part.holds is None or value in part.holds
            ]
            hidden = list(dict.fromkeys(part.hidden + overwritten))
            if part.holds is None or len(hidden) < len(part.holds):
                retained_parts.append(replace(part, hidden=hidden))
        return self._publish(current, retained_parts, rows, metadata, target_slices)

    def compact(self) -> WriteResult:
        """Rewrite the table as one part. Spark packs small files into one task, so it produces few output files."""
        manifest = self.manifest()
        layouts = [part.partitioned_by for part in manifest.parts if part.version] or [
            self.spec.partitioned_by
        ]
        target = Table(
            self.root,
            replace(self.spec, columns=manifest.types, partitioned_by=layouts[-1]),
        )
        return target.replace(self.read(manifest))

    def fold_recent(self) -> None:
        """Run tiered compaction: merge the latest small parts whenever enough accumulate at the same level.

        When called between appends, this keeps both the part count and write amplification
        logarithmic in the number of appends.
        """
        while (current := self.manifest()).parts and (
            level := current.parts[-1].folds
        ) is not None:
            part_count = len(
                list(
                    takewhile(lambda part: part.folds == level, reversed(current.parts))
                )
            )
            if part_count < PARTS_PER_FOLD:
                return
            tier = replace(current, parts=current.parts[-part_count:])
            compacted = self._part(
                self.write(self.read(tier)),
                tier.parts[-1].version,
                tier.slices(),
                level + 1,
            )
            if unsliced_parts := [part for part in tier.parts if part.holds is None]:
                hidden = [
                    value
                    for value in unsliced_parts[0].hidden
                    if not any(p.may_show(value) for p in tier.parts)
                ]
                compacted = [
                    replace(part, holds=None, hidden=hidden) for part in compacted
                ]
            self._commit(
                replace(
                    current,
                    version=current.version + 1,
                    parts=current.parts[:-part_count] + compacted,
                )
            )

    def _publish(
        self,
        current: Manifest,
        retained_parts: list[Part],
        rows: DataFrame | WriteResult,
        metadata: Mapping[str, Any],
        slices: list[str | None] | None = None,
    ) -> WriteResult:
        result = rows if isinstance(rows, WriteResult) else self.write(rows)
        version = current.version + 1
        parts = retained_parts + self._part(result, version, slices)
        types = self.spec.types or result.types
        self._commit(
            Manifest(
                version,
                types,
                self.spec.sliced_by,
                parts,
                {**current.notes, **metadata},
            )
        )
        log.info(
            "%s: published version %d, %d rows written",
            self.spec.name,
            version,
            result.row_count,
        )
        return result

    def _part(
        self,
        result: WriteResult,
        version: int,
        slices: list[str | None] | None,
        level: int = 0,
    ) -> list[Part]:
        """Return a list containing the part for a write, or an empty list if no rows were written."""
        part = Part(
            self.root.relative(result.path), self.spec.partitioned_by, version, slices
        )
        return [
            replace(part, folds=level if result.row_count < SMALL_PART_ROWS else None)
        ] * bool(result.row_count)

    def _commit(self, manifest: Manifest) -> None:
        self.root.create_json(self._manifest_file(manifest.version), asdict(manifest))
        self._known[self.spec.name] = self._read_manifest(manifest.version)

    def _read_manifest(self, version: int) -> Manifest:
        if not version:
            return Manifest(
                0,
                self.spec.types,
                self.spec.sliced_by,
                [self._export] if self._export else [],
                {},
            )
        payload = self.root.read_json(self._manifest_file(version))
        parts = [Part(**part) for part in payload["parts"]]
        return Manifest(
            version, payload["types"], payload["sliced_by"], parts, payload["notes"]
        )

    def _manifest_file(self, version: int) -> str:
        return f"{self.spec.name}/_manifests/{version:010d}.json"
