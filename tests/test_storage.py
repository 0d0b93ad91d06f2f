"""Tests for workspaces, the shared checkpoint directory and tables with atomic batch commits."""

from types import SimpleNamespace

import pytest

from snapledger.errors import ConcurrentWrite
from snapledger.session import freeze, shared_folder, create_small_df
from snapledger.storage.tables import Batch, BatchTable, KeyedTable
from tests.builders import local_path
from tests.compare import rows


def test_workspace_and_checkpoints_use_configured_checkpoint_dir(spark, workspace):
    checkpoint_dir = local_path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = freeze(spark.range(1))
    assert local_path(workspace.path("x")).is_relative_to(checkpoint_dir)
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert rows(checkpointed_df) == [(0,)]


def test_checkpoint_dir_is_updated_when_config_changes():
    set_dir_calls = []
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: "hdfs://nn/old/1",
        setCheckpointDir=set_dir_calls.append,
    )
    for checkpoint_dir in ("hdfs:///old/", "hdfs:///new"):
        shared_folder(
            SimpleNamespace(
                sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
            )
        )
    assert set_dir_calls == ["hdfs:///new"]


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_workspace_rejects_deletes_outside_root(workspace, tmp_path):
    for outside_path in (
        str(tmp_path),
        workspace.path("../other"),
        workspace.root + "-sibling",
    ):
        with pytest.raises(PermissionError):
            workspace.remove(outside_path)
    assert tmp_path.exists()


def test_batch_is_not_visible_until_committed(spark, workspace):
    table = BatchTable(spark, workspace.path("table"), "id bigint")
    first_batch = table.append(spark.range(1), 1)
    staged = table.stage(spark.range(1, 2), 2)
    conflicting = table.stage(spark.range(9), 2)
    pre_commit_df = table.read()
    assert rows(table.read()) == [(0,)]

    table.commit(staged, after=first_batch)
    with pytest.raises(ConcurrentWrite):
        table.commit(conflicting, after=first_batch)
    assert rows(table.read()) == [(0,), (1,)]
    assert rows(pre_commit_df) == [(0,)]
    assert table.abandoned() == [table.folder(conflicting)]


def test_exactly_one_concurrent_commit_succeeds_when_both_pass_conflict_check(
    spark, workspace, monkeypatch
):
    slow_writer, fast_writer = (
        BatchTable(spark, workspace.path("table"), "id bigint") for _ in range(2)
    )
    rename = slow_writer.files.rename
    monkeypatch.setattr(
        slow_writer.files,
        "rename",
        lambda *paths: (fast_writer.append(spark.range(1), 1), rename(*paths)),
    )
    with pytest.raises(ConcurrentWrite):
        slow_writer.append(spark.range(5), 1)
    assert rows(slow_writer.read()) == rows(spark.sql(slow_writer.as_sql())) == [(0,)]


def test_latest_commit_lookup_uses_few_existence_checks(spark, workspace, monkeypatch):
    table = BatchTable(spark, workspace.path("table"), "id bigint")
    exists_calls = []
    for position in range(1, 10_001):
        (commit_dir := local_path(table.root) / f"commits/{position:012d}").mkdir(
            parents=True
        )
        (commit_dir / Batch(position, "rows", "token").name).touch()
    original_exists = table.files.exists
    monkeypatch.setattr(
        table.files,
        "exists",
        lambda path: exists_calls.append(path) or original_exists(path),
    )
    assert table.last().number == 10_000 and len(exists_calls) < 60
    exists_calls.clear()
    assert (
        table.append(spark.range(1), 10_001) == table.last() and len(exists_calls) < 10
    )


@pytest.mark.parametrize(
    ("small_bytes", "batches_left"),
    [(0, 3), (1 << 20, 2)],
    ids=["large table", "small table"],
)
def test_upserts_are_idempotent_and_preserved_by_compaction(
    spark, workspace, monkeypatch, small_bytes, batches_left
):
    monkeypatch.setattr("snapledger.session.SMALL_BYTES", small_bytes)
    monkeypatch.setattr("snapledger.storage.tables.MOST_UNMERGED_BATCHES", 2)
    ddl = "key int, value int"
    table = KeyedTable(
        spark,
        workspace.path("table"),
        ddl,
        ["key"],
        deleted="value IS NULL",
        remove=workspace.remove,
    )
    expected = {}
    for batch_id, (key, value) in enumerate(
        [(1, 1), (2, 2), (1, 3), (2, None), (3, 4), (2, 5), (1, None)]
    ):
        table.upsert(create_small_df(spark, [(key, value)], ddl), batch_id)
        table.upsert(create_small_df(spark, [(key, -1)], ddl), batch_id)
        expected[key] = value
        assert rows(table.read()) == sorted(
            entry for entry in expected.items() if entry[1] is not None
        )
    assert len(list(local_path(workspace.path("table/data")).iterdir())) == batches_left
