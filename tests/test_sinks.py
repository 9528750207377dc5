"""Tests for stored tables and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from faultboard.sinks import stored
from faultboard.sinks.files import HadoopFolder
from faultboard.sinks.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from faultboard.sinks.stored import (
    NULL_PARTITION,
    PartitionSpec,
    StoredTable,
    load_table,
)
from tests.comparing import create_df, collect_sorted_rows
from tests.stopping import Stopped, stopping

SCHEMA = "shelf_no int, name string"
SHELF_LAYOUT = PartitionSpec("shelf", "shelf_no")


@pytest.fixture
def table(spark, output) -> StoredTable:
    table = StoredTable(spark, output, SCHEMA, SHELF_LAYOUT)
    table.append(
        create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (None, "c")]), {"step": 1}
    )
    return table


def read_parquet_rows(spark, folder: Path) -> list[tuple]:
    return collect_sorted_rows(spark.read.parquet(str(folder)), "shelf_no", "name")


def test_replace_overwrites_only_given_partitions_and_retains_old_files(
    spark, table, output
):
    table.replace(create_df(spark, SCHEMA, [(1, "z")]), ["1", NULL_PARTITION])
    assert (
        collect_sorted_rows(load_table(spark, output))
        == read_parquet_rows(spark, output)
        == [(1, "z"), (2, "b")]
    )
    assert collect_sorted_rows(spark.read.parquet(*table.unused_folders())) == [
        (None, "c"),
        (1, "a"),
    ]


def test_staged_rows_are_visible_only_after_publish(spark, table, output):
    original_max_open_files = spark.conf.get(stored.MAX_OPEN_FILES_KEY)
    rows = [
        (None, "z"),
        *((shelf, "z") for shelf in range(2, stored.MAX_OPEN_FILES + 5)),
    ]
    staged_write = table.stage_arranged(create_df(spark, SCHEMA, rows).coalesce(1))
    assert spark.conf.get(stored.MAX_OPEN_FILES_KEY) == original_max_open_files
    assert read_parquet_rows(spark, output) == [(None, "c"), (1, "a"), (2, "b")]
    table.publish(staged_write, ["2", NULL_PARTITION], {"step": 2})
    assert read_parquet_rows(spark, output) == [rows[0], (1, "a"), *rows[1:]]
    assert StoredTable.open(spark, output).progress == {"step": 2}


@pytest.mark.parametrize("moves", [0, 2, 4])
def test_next_reader_completes_interrupted_file_moves(
    spark, table, output, monkeypatch, moves
):
    allowed_moves = iter(range(moves))
    original_move = HadoopFolder.move

    def move_or_raise(*args) -> None:
        if next(allowed_moves, None) is None:
            raise Stopped
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(HadoopFolder, "move", move_or_raise)
        table.replace(create_df(spark, SCHEMA, [(1, "y"), (2, "z")]))
    for _ in range(2):
        assert collect_sorted_rows(load_table(spark, output)) == [(1, "y"), (2, "z")]
        assert read_parquet_rows(spark, output) == [(1, "y"), (2, "z")]


def test_failed_commit_leaves_rows_and_progress_unchanged(spark, table, output):
    with stopping(lambda path: True), pytest.raises(Stopped):
        table.replace(create_df(spark, SCHEMA, [(1, "z")]), progress={"step": 2})
    reopened_table = StoredTable.open(spark, output)
    assert (reopened_table.read().count(), reopened_table.progress) == (3, {"step": 1})
    assert len(read_parquet_rows(spark, output)) == 3


def test_stale_writer_fails_regardless_of_version_lag(
    spark, table, output, monkeypatch
):
    monkeypatch.setattr(stored, "VERSIONS_KEPT", 0)
    stale_writer = StoredTable.open(spark, output)
    for append_count in (1, 2):
        table.append(create_df(spark, SCHEMA, [(3, "first")]))
        with pytest.raises(RuntimeError, match="another writer"):
            stale_writer.append(create_df(spark, SCHEMA, [(3, "second")]))
        assert (
            collect_sorted_rows(StoredTable.open(spark, output).read(["3"]))
            == [(3, "first")] * append_count
        )


def test_long_running_writer_compacts_and_deletes_only_its_own_files(
    spark, table, output, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_APPENDS", 2)
    monkeypatch.setattr(stored, "VERSIONS_KEPT", 1)
    existing_files = {file.name for file in output.rglob("*.*")}
    writer = StoredTable.open(spark, output)
    for name in "vwxyz":
        writer.append(create_df(spark, SCHEMA, [(1, name)]))
    assert (
        "".join(
            name for (name,) in collect_sorted_rows(load_table(spark, output), "name")
        )
        == "abcvwxyz"
    )
    assert len(list(output.rglob("shelf=1/write=*"))) == 3
    assert len(list(output.glob("_versions/*.json"))) == 3
    assert existing_files <= {file.name for file in output.rglob("*.*")}


def test_missing_table_error_includes_table_name(spark, output):
    with pytest.raises(FileNotFoundError, match=output.name):
        load_table(spark, output)


def test_materialize_writes_to_checkpoint_folder(spark):
    (file,) = materialize(spark.range(0, 5, 1, 1)).inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_folders(spark):
    def create_local_scratch_folder() -> Path:
        return Path(create_scratch_folder(spark).removeprefix("file:"))

    outer_folder = create_local_scratch_folder()
    with scratch_scope():
        scoped_folder = create_local_scratch_folder()
        assert scoped_folder.exists()
    assert (
        outer_folder.exists()
        and not scoped_folder.exists()
        and create_local_scratch_folder().exists()
    )


def test_cluster_requires_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
