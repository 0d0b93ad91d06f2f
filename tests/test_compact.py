"""Test snapshot expiry, retention and deletion callbacks during compaction."""

import shutil

import pytest
from pyspark.sql import functions as F

from snapledger import (
    Settings,
    Store,
    compact_store,
    due_for_removal,
    publish_run,
    sync_database,
)
from snapledger.errors import RunNotFound
from snapledger.operators.calls import search_run_log
from snapledger.storage.store import DROPS_KIND
from tests.builders import (
    read_database_contents,
    january_timestamp,
    local_path,
    packed,
    get_call_statuses,
    stored,
)
from tests.compare import rows

LATEST_RUN_SNAPSHOTS = [
    "S_2024_01_01/C_000001",
    "S_2024_01_04/A_000003",
    "S_2024_01_04/B_000002",
    "T_2024_01_04/D_000001",
]


def dropped(store: Store) -> list[str]:
    return [
        name
        for (name,) in rows(
            store.log.read().filter("action = 'DROP'"),
            "table_name || curr_table_version",
        )
    ]


def list_namespaces(store: Store) -> list[str]:
    return sorted(
        partition_dir.name.split("=")[1]
        for partition_dir in local_path(store.root).glob("snapshots/stored_in=*")
    )


def test_drops_snapshots_not_referenced_by_retained_runs(three_runs):
    store = three_runs
    compact_store(store, keep=2)
    assert dropped(store) == ["A1"]
    assert read_database_contents(store.as_of(-1)) == {
        "S.A": [2],
        "S.B": [1],
        "S.C": [],
    }
    with pytest.raises(RunNotFound, match="no intact run"):
        store.as_of(-2)
    with pytest.raises(RunNotFound, match="compaction"):
        store.as_of(store.run_ids()[0])

    compact_store(store, keep=1)
    compact_store(store, keep=1)
    assert dropped(store) == ["A1", "A2", "B1"]
    assert stored(store) == LATEST_RUN_SNAPSHOTS
    assert list_namespaces(store) == ["S_2024_01_01", "S_2024_01_04", "T_2024_01_04"]
    assert (
        get_call_statuses(store.calls.read())[-6:]
        == ["COMPACT BEGIN", "COMPACT END"] * 3
    )


def test_retry_completes_interrupted_compaction(spark, three_runs):
    def remove_and_fail(path: str) -> None:
        three_runs.remove(path)
        raise OSError("connection lost")

    with pytest.raises(OSError, match="connection lost"):
        compact_store(Store(spark, three_runs.root, remove=remove_and_fail), keep=1)
    assert get_call_statuses(three_runs.calls.read())[-1] == "COMPACT FAILURE"
    compact_store(three_runs, keep=1)
    assert dropped(three_runs) == ["A1", "A2", "B1"]
    assert stored(three_runs) == LATEST_RUN_SNAPSHOTS


def test_only_reports_pending_deletions_without_remove_callback(spark, three_runs):
    store = Store(spark, three_runs.root)
    original_snapshots = stored(three_runs)
    compact_store(store, keep=1)
    assert stored(store) == original_snapshots
    for path in list(due_for_removal(store)):
        three_runs.remove(path)
    assert stored(store) == LATEST_RUN_SNAPSHOTS
    assert list(due_for_removal(store)) == []


def test_logs_pending_deletion_count_and_skips_log_scan_after_cleanup(
    spark, three_runs, monkeypatch
):
    store = Store(spark, three_runs.root)
    compact_store(store, keep=1)
    for path in list(due_for_removal(store)):
        three_runs.remove(path)
    compact_store(store, keep=1)
    log_entries_df = search_run_log(store.calls.read(), "due for removal")
    assert rows(log_entries_df, "status", "right(first_line, 3)") == [("END", ": 3")]
    monkeypatch.setattr(
        store.log, "read", lambda *batches: pytest.fail("the log was read again")
    )
    compact_store(store, keep=1)


def test_store_opened_by_path_deletes_through_remove_callback(spark, three_runs):
    removed_dirs = []

    def remove(path: str) -> None:
        removed_dirs.append(path.rpartition("=")[2])
        shutil.rmtree(local_path(path))

    compact_store(Store(spark.newSession(), three_runs.root, remove=remove), keep=1)
    assert stored(three_runs) == LATEST_RUN_SNAPSHOTS
    assert sorted(removed_dirs) == ["A_000001", "B_000001", "S_2024_01_02"]


def test_spare_option_retains_snapshots_of_unpinned_target(spark, three_runs, target):
    read_only_store = Store(spark, three_runs.root, read_only=True)
    publish_run(read_only_store, target, selector=-2)
    compact_store(three_runs, keep=1, spare=[target])
    assert dropped(three_runs) == ["A2"]
    assert (
        read_database_contents(target.published())
        == read_database_contents(three_runs.as_of(-1))
        == {"S.A": [1], "S.B": [1], "S.C": []}
    )
    publish_run(read_only_store, target)
    compact_store(three_runs, keep=1, spare=[target])
    assert (dropped(three_runs), stored(three_runs)) == (
        ["A1", "A2", "B1"],
        LATEST_RUN_SNAPSHOTS,
    )


def test_sync_compacts_using_retention_setting(spark, three_runs):
    sync_database(
        packed(spark, {"T.D": [5]}),
        three_runs,
        now=january_timestamp(5),
        settings=Settings(keep_runs=2),
    )
    assert stored(three_runs) == [*LATEST_RUN_SNAPSHOTS, "T_2024_01_05/D_000002"]


def test_rejects_path_traversal_in_tampered_log(spark, three_runs):
    state, removed_dirs = three_runs.state(), []
    tampered_df = state.newest_manifest.withColumns(
        {"action": F.lit("DROP"), "location": F.lit("../../elsewhere/x")}
    )
    state.append(tampered_df, state.next_run_id(january_timestamp(9)), DROPS_KIND)
    with pytest.raises(ValueError, match="not the location"):
        compact_store(Store(spark, three_runs.root, remove=removed_dirs.append), keep=3)
    assert removed_dirs == []


def test_requires_at_least_one_retained_run(three_runs):
    with pytest.raises(ValueError, match="at least one run"):
        compact_store(three_runs, keep=0)
    with pytest.raises(ValueError, match="at least 1"):
        Settings(keep_runs=0)
