"""Incremental, batch-level sync of a downstream table with staged transactions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from strongroom.sources.tables import Table


@dataclass(frozen=True)
class BatchIncrement:
    """Batches to load, all their rows, and the manifest notes to commit with them. A batch may have become empty."""

    batch_numbers: list[int]
    rows: DataFrame
    notes: dict[str, Any]


def iter_batch_increments(
    staging: Table, target: Table, everything: bool = False
) -> Iterator[BatchIncrement]:
    """Yield the batches added, replaced or emptied since the last sync of ``target``, a table sliced by batch.

    All but the latest of these batches form one increment, and the latest follows on its own. The caller must replace
    each increment's slices before requesting the next, so that loads are idempotent and an interrupted run can resume.
    No other batches are read.
    """
    staging_manifest = staging.manifest()
    target_manifest = target.manifest()
    synced_version = -1 if everything else target_manifest.notes.get("staged", -1)
    batch_numbers = set(target_manifest.notes.get("waiting", ()))
    if (added := staging_manifest.after(synced_version)).parts:
        # Collects only one row per batch.
        batch_numbers.update(
            batch_no
            for (batch_no,) in staging.read(added)
            .select("batch_no")
            .distinct()
            .collect()
        )
    synced_parts = [
        part for part in staging_manifest.parts if part.version <= synced_version
    ]
    batch_numbers.update(
        int(batch)
        for batch in target_manifest.slices()
        if not any(part.may_show(batch) for part in synced_parts)
    )

    batch_numbers = sorted(batch_numbers)
    for current, pending in (
        (batch_numbers[:-1], batch_numbers[-1:]),
        (batch_numbers[-1:], []),
    ):
        if current:
            parts = [
                part
                for part in staging_manifest.parts
                if any(map(part.may_show, map(str, current)))
            ]
            df = staging.read(replace(staging_manifest, parts=parts)).filter(
                staging.in_slices(current)
            )
            yield BatchIncrement(
                current, df, {"staged": staging_manifest.version, "waiting": pending}
            )
