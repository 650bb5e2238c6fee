"""Batch-updated tables and the shared scratch directory."""

import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from cardflow import workspace
from cardflow.sources import batch_tables, files
from cardflow.sources.batch_tables import AppendTable, KeyedTable, PartitionedTable
from tests.support import create_df, rows


def inject_write_failure(df):
    return df.repartition(2).filter(expr("assert_true(rand() > 2) IS NULL"))


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "FOLDERS_PER_MERGE", 3)
    rng, expected = random.Random(4), {}
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch_id in range(0, 22, 2):
        updates = dict(
            zip(rng.sample(["a", "b", "c", "d", "", None], 2), [batch_id, None])
        )
        assert table.apply(create_df(spark, "key value", updates.items()), batch_id)
        expected |= updates
        assert dict(rows(table.read().drop("_batch"))) == expected
    assert table.read().count() == len(expected)
    assert len(table.batches()) - len(table.obsolete_folders()) == 3


def test_table_remains_usable_after_deleting_obsolete_paths(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FOLDERS_PER_MERGE", 2)
    table = AppendTable(spark, str(tmp_path / "numbers"), ["n"])
    (tmp_path / "progress").mkdir()
    for batch_id in range(5):
        table.apply(create_df(spark, "n", [(batch_id,)]), batch_id)
        for path in map(Path, batch_tables.obsolete_paths(spark, str(tmp_path))):
            (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert rows(table.read()) == [(n, n) for n in range(5)]
    assert table.batches() == [3, 4]


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ["n"])
    single_row_df = create_df(spark, "n", [(1,)])
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.apply(single_row_df, 0) and not table.apply(single_row_df, 0)
    with pytest.raises(PySparkException):
        table.apply(inject_write_failure(single_row_df), 1)
    assert rows(table.read()) == [(1, 0)]
    assert table.apply(single_row_df, 1)
    assert rows(table.changes_since(1)) == [(1, 1)]
    with pytest.raises(ValueError, match="already at batch 1"):
        table.apply(single_row_df, 0)


def test_partition_overwrite_is_atomic(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "text string")
    table.replace(
        create_df(spark, "_partition text", [(1, "kept"), (2, "old"), (2, "old")])
    )
    updates_df = create_df(spark, "_partition text", [(2, "new"), (3, "added")])
    with pytest.raises(PySparkException):
        table.replace(inject_write_failure(updates_df))
    assert rows(table.read()) == [("kept", 0), ("old", 0), ("old", 0)]
    table.replace(updates_df)
    assert rows(table.read()) == [("added", 1), ("kept", 0), ("new", 1)]
    assert rows(table.read({1, 9})) == [("kept", 0)]


def test_scratch_tables_use_shared_dir_and_cleanup_preserves_other_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (shared_dir / "someone-elses").write_text("keep")
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    paths = [
        Path(path.removeprefix("file://")) for path in materialized_df.inputFiles()
    ]
    assert all(path.is_relative_to(shared_dir) and path.exists() for path in paths)
    workspace.remove_scratch(spark)
    assert not any(path.exists() for path in paths)
    assert (shared_dir / "someone-elses").exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "numbers"
        )


def test_directory_listing_and_file_size(spark, tmp_path):
    folder = tmp_path / "a, b"
    names = ["_x=1", "one,two", "é {%20}"]
    assert files.list_names(spark, str(folder)) == []
    folder.mkdir()
    assert files.list_names(spark, str(folder)) == []
    for name in names:
        (folder / name).write_bytes(b"1234")
    assert files.list_names(spark, str(folder)) == names
    assert files.size(spark, str(folder / names[2])) == 4
