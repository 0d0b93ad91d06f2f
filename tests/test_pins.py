"""Tests that pins recorded in the store protect published snapshots from compaction."""

import shutil
from random import Random

import pytest

from snapledger import (
    Settings,
    Store,
    Target,
    compact_store,
    due_for_removal,
    publish_run,
    replicate_store,
    sync_database,
)
from snapledger.cli import main
from snapledger.errors import ReadOnlyStore, RunNotFound
from tests.builders import (
    read_database_contents,
    january_timestamp,
    local_path,
    packed,
    stored,
)
from tests.compare import rows

OLDEST_CONTENTS = {"S.A": [1], "S.B": [1], "S.C": []}
NEVER_COMPACT = Settings(keep_runs=None)


def list_snapshot_versions(store: Store) -> list[str]:
    """Return the snapshots on disk as sorted name and version labels, such as ``A2``."""
    return sorted(
        folder.split("/")[1].replace("_00000", "") for folder in stored(store)
    )


def delete_folder(uri: str) -> None:
    shutil.rmtree(local_path(uri))


def fail(*arguments):
    raise OSError("connection lost")


@pytest.mark.parametrize(
    "pinned", [True, False], ids=["by its pins", "by its own listing"]
)
def test_run_published_outside_retention_survives_compaction(
    spark, store, target, pinned
):
    sync_database(packed(spark, {"S.A": [1]}), store, now=january_timestamp(1))
    sync_database(
        packed(spark, {"S.A": [1], "S.B": [2]}),
        store,
        now=january_timestamp(2),
        settings=Settings(keep_runs=1),
    )
    publish_run(Store(spark, store.root, read_only=not pinned), target, selector=-1)
    protected_targets = [] if pinned else [target]
    sync_database(
        packed(spark, {"S.A": [3]}),
        store,
        now=january_timestamp(3),
        settings=Settings(keep_runs=1),
        spare=protected_targets,
    )
    assert (
        read_database_contents(target.published()),
        list_snapshot_versions(store),
    ) == ({"S.A": [1]}, ["A1", "A2", "B1"])


def test_target_pins_snapshots_until_republished_or_released(
    workspace, three_runs, capsys
):
    first_target = Target.inside(workspace, "first")
    second_target = Target.inside(workspace, "second")
    publish_run(three_runs, first_target, selector=-2)
    publish_run(three_runs, second_target, selector=-1)
    compact_store(Store.inside(workspace), keep=1)
    assert list_snapshot_versions(three_runs) == [
        "A1",
        "A2",
        "A3",
        "B1",
        "B2",
        "C1",
        "D1",
    ]

    latest_run_id = publish_run(three_runs, first_target)
    compact_store(Store.inside(workspace), keep=1)
    assert list_snapshot_versions(three_runs) == ["A2", "A3", "B1", "B2", "C1", "D1"]

    assert main(["pins", three_runs.root, "--release", workspace.path("unknown")]) == 1
    assert main(["pins", three_runs.root, "--release", second_target.root]) == 0
    assert (
        capsys.readouterr().out
        == f"{first_target.root}: 4 snapshots of run {latest_run_id}\n"
    )
    compact_store(Store.inside(workspace), keep=1)
    assert list_snapshot_versions(three_runs) == ["A3", "B2", "C1", "D1"]
    assert rows(three_runs.log.read().filter("action = 'DROP'"), "count(*)") == [(3,)]


def test_refresh_failing_before_view_update_pins_old_and_new_snapshots(
    spark, three_runs, tmp_path, monkeypatch
):
    target = Target(spark, str(tmp_path), catalog_prefix="stopped_")
    publish_run(three_runs, target, selector=-2)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr("snapledger.plans.refresh.create_views", fail)
        publish_run(three_runs, target, selector=-1)
    compact_store(three_runs, keep=1)
    assert (
        rows(spark.table("stopped_s.a")),
        rows(target.published().table("S", "A")),
    ) == ([(1,)], [(2,)])


def test_refresh_fails_when_concurrent_compaction_drops_run(
    workspace, three_runs, target, monkeypatch
):
    original_hold = three_runs.pins.hold
    monkeypatch.setattr(
        three_runs.pins,
        "hold",
        lambda *args: compact_store(Store.inside(workspace), 1) or original_hold(*args),
    )
    with pytest.raises(RunNotFound, match="compaction"):
        publish_run(three_runs, target, selector=-2)
    assert read_database_contents(target.published()) == {}


def test_compaction_defers_deleting_concurrently_published_snapshots(
    workspace, three_runs, target, monkeypatch
):
    original_commit = three_runs.log.commit

    def publish_and_commit(*arguments, **kwargs) -> None:
        publish_run(Store.inside(workspace), target, selector=-2)
        original_commit(*arguments, **kwargs)

    monkeypatch.setattr(three_runs.log, "commit", publish_and_commit)
    compact_store(three_runs, keep=1)
    assert (
        read_database_contents(target.published()),
        list(due_for_removal(three_runs)),
    ) == (OLDEST_CONTENTS, [])
    publish_run(three_runs, target)
    compact_store(Store.inside(workspace), keep=1)
    assert list_snapshot_versions(three_runs) == ["A3", "B2", "C1", "D1"]


def test_replica_applies_deletions_except_for_pinned_snapshots(
    workspace, three_runs, target
):
    replica = Store.inside(workspace, "replica")
    replicate_store(three_runs, replica)
    publish_run(replica, target, selector=-2)
    compact_store(three_runs, keep=1)
    replicate_store(three_runs, replica)
    assert (
        read_database_contents(target.published()),
        list_snapshot_versions(replica),
    ) == (OLDEST_CONTENTS, ["A1", "A3", "B1", "B2", "C1", "D1"])


def test_read_only_store_rejects_writes(spark, three_runs):
    with pytest.raises(ReadOnlyStore):
        compact_store(Store(spark, three_runs.root, read_only=True), keep=1)


def test_cli_compact_deletes_only_with_remove_callback(three_runs, capsys):
    compact_args = ["compact", three_runs.root, "--keep", "1"]
    snapshots_before = stored(three_runs)
    assert main(compact_args) == 0
    pending_output = capsys.readouterr().out
    assert stored(three_runs) == snapshots_before
    pending_names = sorted(line.rpartition("=")[2] for line in pending_output.split())
    assert pending_names == ["A_000001", "A_000002", "B_000001", "S_2024_01_02"]
    assert main([*compact_args, "--remove-with", f"{__name__}:delete_folder"]) == 0
    assert sorted(capsys.readouterr().out.split()) == sorted(pending_output.split())
    assert list_snapshot_versions(three_runs) == ["A3", "B2", "C1", "D1"]


def test_published_tables_stay_readable_through_random_history(spark, workspace, store):
    rng = Random(5)
    targets = [Target.inside(workspace, name) for name in ("one", "two")]
    intact_runs, published, latest = {}, {}, {}
    for day in range(1, 8):
        name = rng.choice(["S.A", "S.B", "T.C"])
        latest = latest | {name: [latest.get(name, [0])[0] + 1]}
        intact_runs[
            sync_database(
                packed(spark, latest),
                store,
                now=january_timestamp(day),
                settings=NEVER_COMPACT,
            )
        ] = latest
        target, run_id = rng.choice(targets), rng.choice(list(intact_runs))
        publish_run(store, target, run_id)
        replaced_schemas = {name[0] for name in intact_runs[run_id]}
        published[target] = {
            name: values
            for name, values in published.get(target, {}).items()
            if name[0] not in replaced_schemas
        }
        published[target] |= intact_runs[run_id]

        compact_store(store, keep=1, now=january_timestamp(day, 12))
        required_snapshots = {
            f"{name[-1]}{version}"
            for contents in (latest, *published.values())
            for name, (version,) in contents.items()
        }
        assert list_snapshot_versions(store) == sorted(required_snapshots)
        intact_runs = {
            run: contents
            for run, contents in intact_runs.items()
            if {f"{n[-1]}{v}" for n, (v,) in contents.items()} <= required_snapshots
        }
    assert {
        target: read_database_contents(target.published()) for target in published
    } == published
