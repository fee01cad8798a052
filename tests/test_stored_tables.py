"""Tests that writes to stored tables are atomic and non-destructive."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from chalkline import StoredTable
from chalkline.sources.scratch import (
    eager_checkpoint,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.support.compare import collect_sorted_column
from tests.support.stops import stopped_after

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "day date, value long")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), "day")


@pytest.fixture
def table(reopen, rows):
    table = reopen()
    table.append(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    return table


def test_append_preserves_existing_rows(table, reopen, rows):
    table.append(rows((MONDAY, 1)))

    assert collect_sorted_column(reopen().read(), "value") == [1, 1, 2, 3]
    assert reopen().read([None]).collect() == [(None, 3)]
    assert set(reopen().partitions()) == {MONDAY, TUESDAY, None}


def test_replace_overwrites_only_listed_partitions(table, reopen, rows):
    untouched_files = table.read([None]).inputFiles()

    table.replace(rows((MONDAY, 10)), [MONDAY, TUESDAY])

    assert collect_sorted_column(reopen().read(), "value") == [3, 10]
    assert reopen().read([None]).inputFiles() == untouched_files
    assert TUESDAY in reopen().partitions()


def test_table_can_be_overwritten_from_its_own_snapshot(table, reopen):
    snapshot_df = table.read()

    table.replace_all(
        snapshot_df.selectExpr("day", "value * 2 AS value").filter("value > 2")
    )

    assert collect_sorted_column(reopen().read(), "value") == [4, 6]
    assert collect_sorted_column(snapshot_df, "value") == [1, 2, 3]


def test_compaction_rewrites_only_fragmented_partitions(table, rows):
    table.append(rows((MONDAY, 4)))
    untouched_files = table.read([TUESDAY]).inputFiles()

    table.compact(max_folders=1)

    assert collect_sorted_column(table.read(), "value") == [1, 2, 3, 4]
    assert len(table.read([MONDAY]).inputFiles()) == 1
    assert table.read([TUESDAY]).inputFiles() == untouched_files


def test_uncommitted_write_is_invisible_and_listed_for_cleanup(table, reopen, rows):
    with stopped_after(0):
        table.replace_all(rows((MONDAY, 10)))

    assert collect_sorted_column(reopen().read(), "value") == [1, 2, 3]
    assert [Path(folder).name for folder in reopen().superseded_folders()] == [
        "day=2024-01-15"
    ]


def test_replace_all_preserves_unmanaged_files(table, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table.replace_all(rows())

    assert table.read().collect() == []
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("schema", [None, "value long"])
def test_reading_table_as_plain_parquet_fails(spark, table, rows, tmp_path, schema):
    table.replace_all(rows((MONDAY, 1)))

    with pytest.raises(Exception, match="read-this-table-with-chalkline"):
        spark.read.load(str(tmp_path), "parquet", schema).collect()


def test_version_expiry_deletes_only_files_superseded_by_same_writer(
    spark, table, rows, tmp_path
):
    with stopped_after(0):
        table.append(rows((MONDAY, 4)))
    (tmp_path / "_data" / "notes.txt").write_text("keep me")
    preexisting_files = {path for path in tmp_path.rglob("*") if path.is_file()}
    expiring_table = StoredTable(spark, str(tmp_path), keep_versions=1)

    written_files = []
    for value in range(4):
        expiring_table.replace(rows((MONDAY, value)), [MONDAY])
        written_files += [
            Path(urlparse(file).path)
            for file in expiring_table.read([MONDAY]).inputFiles()
        ]

    assert [path.exists() for path in written_files] == [False, False, True, True]
    assert all(path.exists() for path in preexisting_files)
    assert collect_sorted_column(expiring_table.read(), "value") == [2, 3, 3]


def test_stale_writer_fails_on_commit_conflict(table, reopen, rows):
    reopen().append(rows((MONDAY, 4)))

    with pytest.raises(FileExistsError):
        table.append(rows((MONDAY, 5)))
    assert collect_sorted_column(reopen().read(), "value") == [1, 2, 3, 4]


def test_rejects_unlisted_partition_and_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="day=2024-01-16"):
        table.replace(rows((TUESDAY, 9)), [MONDAY])
    with pytest.raises(ValueError, match="holds"):
        table.append(rows((MONDAY, 9)).selectExpr("day", "string(value) AS value"))
    assert collect_sorted_column(table.read(), "value") == [1, 2, 3]


def test_write_without_batch_id_preserves_last_batch_id(table, reopen, rows):
    assert not table.has_batch(0)
    table.append(rows((MONDAY, 4)), batch_id=4)
    table.append(rows((MONDAY, 5)))

    assert [reopen().has_batch(batch_id) for batch_id in (3, 4, 5)] == [
        True,
        True,
        False,
    ]


def test_reading_nonexistent_table_fails(reopen):
    with pytest.raises(FileNotFoundError):
        reopen().read()


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")

    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert eager_checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())

    with scratch_scope():
        assert materialize(outer_df).count() == 3

    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
