"""Tests for warehouse staging, commits and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import sorted_column_values, frame, rows
from tillstar.session import run_in_parallel
from tillstar.sources import storage
from tillstar.sources.storage import StoragePath, ScratchFolder
from tillstar.sources.warehouse import Warehouse, partition_name


def test_staged_tables_become_visible_atomically_on_commit(spark, warehouse):
    staged = [
        warehouse.stage("a", spark.range(1)),
        warehouse.stage("b", spark.range(2)),
    ]
    assert warehouse.tables() == []
    assert staged[1].rows.count() == 2
    warehouse.commit(*staged, marks={"step": "done"})

    reopened = Warehouse(spark, warehouse.root.uri)
    assert (reopened.tables(), reopened.version()) == (["a", "b"], 1)
    assert reopened.marks() == {"step": "done"}


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "t", spark.range(9).where(F.assert_true(F.col("id") < 8).isNull())
        )
    assert sorted_column_values(warehouse.read("t"), "id") == [0, 1]


def test_reader_keeps_its_version_after_table_is_replaced(spark, warehouse):
    original_df = warehouse.replace("t", spark.range(2))
    warehouse.replace("t", frame(spark, other=["x"]))
    assert sorted_column_values(original_df, "id") == [0, 1]
    assert rows(warehouse.read("t")) == [("x",)]
    (unused_dir,) = warehouse.unused_folders()
    assert spark.read.parquet(unused_dir).count() == 2


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    snapshot = warehouse.snapshot()
    warehouse.replace("t", spark.range(2))
    assert snapshot.read("t").count() == 1
    with pytest.raises(ValueError, match="read-only"):
        snapshot.commit()


def test_partition_overwrite_delete_append_and_compaction(spark, warehouse):
    warehouse.replace("t", frame(spark, part=[1, 2, 3, None], v=list("abcd")), ["part"])
    replaced_partitions = [partition_name(part=2), partition_name(part=None)]
    replacement_df = frame(spark, part=[2], v=["B"])
    warehouse.commit(
        warehouse.stage_partitions("t", replacement_df, ["part"], replaced_partitions)
    )
    warehouse.commit(
        warehouse.stage_append("t", frame(spark, v=["e"], part=[1]), ["part"])
    )

    assert sorted_column_values(warehouse.read("t"), "v") == ["B", "a", "c", "e"]
    assert sorted_column_values(warehouse.read("t", ["part=1"]), "v") == ["a", "e"]
    assert [
        path.rpartition("/")[2] for path in warehouse.unused_folders()
    ] == replaced_partitions
    untouched_files = warehouse.read("t", ["part=3"]).inputFiles()
    warehouse.compact("t", min_folders=2)
    assert warehouse.read("t", ["part=3"]).inputFiles() == untouched_files
    assert len(warehouse.read("t").inputFiles()) == 3
    assert sorted_column_values(warehouse.read("t"), "v") == ["B", "a", "c", "e"]


def test_unpartitioned_table_is_fully_compacted(spark, warehouse):
    for i in range(3):
        warehouse.commit(warehouse.stage_append("t", frame(spark, n=[i])))
    warehouse.compact("t", min_folders=3)
    assert len(warehouse.read("t").inputFiles()) == 1
    assert sorted_column_values(warehouse.read("t"), "n") == [0, 1, 2]


def test_append_rejects_partitioning_or_schema_mismatch(spark, warehouse):
    warehouse.replace("t", frame(spark, part=[1], v=[1]))
    with pytest.raises(ValueError, match="partitioned by"):
        warehouse.commit(
            warehouse.stage_append("t", frame(spark, part=[1], v=[1]), ["part"])
        )
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.commit(
            warehouse.stage_append("t", frame(spark, part=[1], v=["text"]))
        )


def test_reading_missing_table_raises_unless_schema_is_given(warehouse):
    with pytest.raises(LookupError):
        warehouse.read("t")
    assert warehouse.read("t", like="a int").dtypes == [("a", "int")]


def test_concurrent_commits_all_succeed(spark, warehouse):
    run_in_parallel(
        spark, [lambda n=n: warehouse.commit(marks={str(n): "x"}) for n in range(12)]
    )
    assert len(warehouse.marks()) == warehouse.version() == 12


def test_create_does_not_overwrite_existing_file(spark, tmp_path):
    file = StoragePath(spark, str(tmp_path)) / "note"
    file.create("first £")
    with pytest.raises(FileExistsError):
        file.create("second")
    assert file.read_text() == "first £"


def test_scratch_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    root = (
        spark.conf.get(storage.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with ScratchFolder(spark) as scratch:
        assert scratch.hold(spark.range(3)).count() == 3
        assert Path(scratch.uri).parent == Path(root)
    assert not scratch.exists()
    assert StoragePath(spark, root).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        ScratchFolder(SimpleNamespace(conf={}, sparkContext=cluster_context))
