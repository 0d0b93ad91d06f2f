"""Tests for detecting and replacing corrupt snapshots, using simulated corruption."""

import pytest

from snapledger import (
    Store,
    TableSource,
    Target,
    compact_store,
    publish_run,
    repair_store,
    sync_database,
)
from snapledger.cli import main
from snapledger.operators.audit import check_log_invariants
from tests.builders import (
    read_database_contents,
    get_file_stats,
    january_timestamp,
    write_files,
    local_path,
    manifest,
    packed,
    get_call_statuses,
)
from tests.compare import rows


def get_snapshot_path(store: Store, table_name: str) -> str:
    return store.snapshots.path(
        dict(rows(store.state().newest_manifest, "table_name", "location"))[table_name]
    )


def fail(*arguments, **keywords):
    raise OSError("connection lost")


def test_repair_creates_new_versions_only_for_corrupt_objects(spark, store, target):
    database = {
        "S.BROKEN": [1],
        "S.EDITED": [1],
        "S.EMPTIED": [1],
        "S.EMPTY": [],
        "S.FINE": [1],
        "S.LOST": [],
    }
    sync_database(packed(spark, database), store, now=january_timestamp(1))
    publish_run(store, target)
    snapshot_paths = {
        name: get_snapshot_path(store, name)
        for name in ("BROKEN", "EDITED", "EMPTIED", "LOST")
    }
    (local_path(snapshot_paths.pop("BROKEN")) / "part-9.parquet").write_text(
        "no Parquet at all"
    )
    for name, path in snapshot_paths.items():
        store.remove(path)
        if name != "LOST":
            spark.sql(f"SELECT 7 AS value WHERE {name == 'EDITED'}").write.parquet(path)
    stats_before = get_file_stats(store.snapshots.path("stored_in=S_2024_01_01"))

    updated_source = packed(spark, database | {"S.FINE": [2], "S.NEW": [3]})
    findings_df, run_id = repair_store(
        updated_source, store, [target], january_timestamp(2)
    )
    assert rows(findings_df, "table_name", "status", "repaired") == [
        ("BROKEN", "unreadable", True),
        ("EDITED", "content_mismatch", True),
        ("EMPTIED", "row_count_mismatch", True),
        ("EMPTY", "ok", False),
        ("FINE", "ok", False),
        ("LOST", "missing", True),
    ]
    assert manifest(store, run_id) == [
        "CREATE BROKEN2",
        "CREATE EDITED2",
        "CREATE EMPTIED2",
        "REFERENCE EMPTY1",
        "REFERENCE FINE1",
        "CREATE LOST2",
    ]
    assert read_database_contents(target.published()) == database
    assert (
        get_file_stats(store.snapshots.path("stored_in=S_2024_01_01")) == stats_before
    )

    second_repair = repair_store(updated_source, store, [target], january_timestamp(3))
    assert (
        second_repair.run_id,
        set(rows(second_repair.findings, "status", "repaired")),
    ) == (None, {("ok", False)})
    assert (
        get_call_statuses(store.calls.read())[2:] == ["REPAIR BEGIN", "REPAIR END"] * 2
    )
    assert (
        target.generations.length() == 2
        and check_log_invariants(store.log.read()).first().healthy
    )


def test_repair_retry_completes_interrupted_refresh(
    spark, workspace, three_runs, monkeypatch
):
    affected_target = Target.inside(workspace, "affected")
    lagging_target = Target.inside(workspace, "behind")
    publish_run(three_runs, affected_target)
    publish_run(three_runs, lagging_target, selector=-2)
    three_runs.remove(get_snapshot_path(three_runs, "A"))
    source = packed(spark, {"S.A": [3]})
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(affected_target, "switch", fail)
        repair_store(source, three_runs, [affected_target, lagging_target])
    assert (
        repair_store(source, three_runs, [affected_target, lagging_target]).run_id
        is None
    )
    compact_store(three_runs, keep=1)
    assert [
        rows(target.published().table("S", "A"))
        for target in (affected_target, lagging_target)
    ] == [[(3,)], [(1,)]]


def test_unrecoverable_objects_are_reported_and_unpublished(
    spark, store, target, tmp_path, capsys
):
    source_dir = write_files(
        tmp_path, {"a.parquet": {"id": [1]}, "b.parquet": {"id": [2]}}
    )
    sync_database(TableSource.from_folder(spark, source_dir), store)
    publish_run(store, target)
    store.remove(store.snapshots.files.root)
    assert (
        main(
            [
                "repair",
                source_dir,
                store.root,
                "--ignore",
                "b.*",
                "--refresh",
                target.root,
            ]
        )
        == 1
    )
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "missing: MAIN.b",
        "repaired: MAIN.a",
    ]
    assert rows(target.published().summary(), "table_name", "version", "row_count") == [
        ("a", 2, 1)
    ]
