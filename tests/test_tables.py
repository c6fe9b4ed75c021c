"""Test that warehouse table writes are atomic and never modify the original source files."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from strongroom.model import H_ACCOUNTS, STG_TRANSACTIONS, TableSpec
from strongroom.plans.upkeep import compact_table
from strongroom.sources.scratch import materialize, get_scratch_root
from strongroom.sources.warehouse import Warehouse, read_table
from tests.compare import collect_sorted_rows
from tests.samples import make_df, make_report, write_exports

NOTES = TableSpec("notes", {"topic": "string", "value": "int"}, sliced_by="topic")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(spark, str(tmp_path / "odd [name] {1}"))


def notes(spark, *rows):
    return make_df(spark, rows, **NOTES.types)


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table(NOTES)
    snapshots = [table.read()]
    for write, value in ((table.append, 1), (table.append, 2), (table.replace, 3)):
        write(notes(spark, ("a", value)))
        snapshots.append(table.read())
    assert [collect_sorted_rows(df, "value") for df in snapshots] == [
        [],
        [(1,)],
        [(1,), (2,)],
        [(3,)],
    ]


@pytest.mark.parametrize("change", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, change):
    table = warehouse.table(NOTES)
    table.append(notes(spark, ("a", 1)))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "IF(id = 7, raise_error('disk full'), 'b') AS topic", "2 AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(table, change)(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_retried_task_writes_and_counts_rows_exactly_once(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 50_000, 1, 2).mapInArrow(fail_on_first_attempt, "id bigint")
    assert (
        warehouse.table("numbers").append(df).row_count
        == warehouse.read("numbers").count()
        == 50_000
    )


@pytest.mark.parametrize("partitioned_by", [None, "topic"])
def test_replace_slices_does_not_rewrite_other_slices(spark, warehouse, partitioned_by):
    table = warehouse.table(replace(NOTES, partitioned_by=partitioned_by))
    first_write = table.append(notes(spark, ("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.replace_slices(notes(spark, ("a", 2), (None, 2)), ["a", "b", None])
    table.replace_slices(notes(spark, (None, 3)), [None])
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(warehouse.read("notes"))
        == [(None, 3), ("a", 2), ("c", 1)]
    )
    table.replace_slices(notes(spark), ["a", "b", None])
    assert collect_sorted_rows(table.read()) == [("c", 1)]
    assert [warehouse.root.resolve(part.path) for part in table.manifest().parts] == [
        first_write.path
    ]


def test_compaction_preserves_rows_metadata_and_partitioning(spark, warehouse):
    table = warehouse.table(replace(NOTES, partitioned_by="topic"))
    table.append(notes(spark, ("a", 1), ("b", 1)), through=1)
    table.replace_slices(notes(spark, ("b", 2)), ["b"])
    assert collect_sorted_rows(
        compact_table(spark, warehouse.root.location, NOTES.name)
    ) == [("notes", 2)]
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert [part.partitioned_by for part in table.manifest().parts] == ["topic"]
    assert table.manifest().notes == {"through": 1}


def test_concurrent_write_conflict_fails_slower_writer(spark, warehouse, monkeypatch):
    slow_writer = warehouse.table(NOTES)
    fast_writer = warehouse.table(NOTES)
    monkeypatch.setattr(
        slow_writer,
        "write",
        lambda df: fast_writer.append(notes(spark, ("fast", 1)))
        and fast_writer.write(df),
    )
    with pytest.raises(FileExistsError):
        slow_writer.append(notes(spark, ("slow", 1)))
    assert collect_sorted_rows(fast_writer.read()) == [("fast", 1)]


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="value"):
        warehouse.table(NOTES).append(
            make_df(spark, [("a", 1)], topic="string", value="bigint")
        )


def test_append_does_not_modify_export_directory(spark, tmp_path):
    exports = write_exports(tmp_path, stg_transactions=[make_report()])
    paths_before = sorted(tmp_path.rglob("*"))
    staging = Warehouse.open(spark, exports).table(STG_TRANSACTIONS)
    staging.append(staging.read())
    assert staging.read().count() == 2
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_reads_partitioned_export(spark, tmp_path):
    rows = [make_report(1, batch=1), make_report(2, batch=10)]
    staged_df = make_df(spark, rows, **STG_TRANSACTIONS.types)
    staged_df.write.parquet(
        str(tmp_path / "stg_transactions.parquet"), partitionBy="batch_no"
    )
    assert (
        collect_sorted_rows(read_table(spark, str(tmp_path), STG_TRANSACTIONS)) == rows
    )


def test_invalid_location_or_table_name_raises(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "nowhere"), H_ACCOUNTS)
    with pytest.raises(FileNotFoundError):
        warehouse.read("misspelt")
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, warehouse.root.location)


def test_materialize_writes_to_session_checkpoint_directory(spark):
    path = Path(materialize(spark.range(3)).path.removeprefix("file:"))
    assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_compacting_recent_parts_preserves_rows_slices_and_change_tracking(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("strongroom.sources.tables.PARTS_PER_FOLD", 2)
    table = warehouse.table(NOTES)
    table.replace_slices(notes(spark, ("a", 1), ("b", 1)), ["a", "b"])
    table.replace_slices(notes(spark, ("b", 2), ("c", 2)), ["b", "c"])
    table.fold_recent()
    manifest = table.manifest()
    assert (len(manifest.parts), manifest.slices(), manifest.after(2).parts) == (
        1,
        ["a", "b", "c"],
        [],
    )
    assert collect_sorted_rows(table.read(manifest.after(1))) == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]


def test_pinned_table_sees_only_its_own_commits(spark, warehouse):
    pinned_table = warehouse.table(NOTES).pinned()
    pinned_table.append(notes(spark, ("own", 1)))
    warehouse.table(NOTES).append(notes(spark, ("other", 1)))
    assert collect_sorted_rows(pinned_table.read()) == [("own", 1)]
    with pytest.raises(FileExistsError):
        pinned_table.append(notes(spark, ("own", 2)))
