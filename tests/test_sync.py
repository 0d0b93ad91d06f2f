"""Tests for fingerprint-based and change feed syncs: copying, logging and failure recovery."""

from datetime import datetime, time

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from snapledger import (
    DailyExports,
    PackedSource,
    Settings,
    Store,
    backfill,
    record_copies,
    snapshot_copy,
    sync_database,
    unrecorded_copies,
    verify_store,
)
from snapledger.errors import ConcurrentWrite, SnapshotAlreadyExists
from snapledger.functions.times import epoch_millis
from snapledger.operators import audit, calls
from snapledger.session import create_small_df
from tests.builders import (
    read_database_contents,
    get_file_stats,
    january_timestamp,
    manifest,
    packed,
    get_call_statuses,
    stored,
)
from tests.compare import rows


def feed(spark, *requests: tuple[str, int | None, datetime]):
    ddl = "table_schema string, table_name string, request_id bigint, request_ts timestamp, bytes bigint"
    return create_small_df(spark, [("S", *request, None) for request in requests], ddl)


def with_post_copy_hook(source: PackedSource, hook) -> PackedSource:
    """Patch ``source`` to call ``hook`` after its rows are written but before they are recorded, and return it."""
    original_copy = source.copy
    source.copy = lambda *args: (original_copy(*args), hook())
    return source


def fail():
    raise OSError("connection lost")


def test_sync_copies_only_changed_objects_and_lists_all_in_manifest(spark, store):
    first_run_id = sync_database(
        packed(spark, {"S.A": [1], "S.B": [1, 2], "S.C": []}),
        store,
        now=january_timestamp(1),
    )
    initial_file_stats = get_file_stats(store.snapshots.path("stored_in=S_2024_01_01"))
    second_run_id = sync_database(
        packed(spark, {"S.A": [2], "S.B": [1, 2], "S.C": []}),
        store,
        now=january_timestamp(2),
    )
    reordered_run_id = sync_database(
        packed(spark, {"S.A": [2], "S.B": [2, 1], "S.C": []}),
        store,
        now=january_timestamp(3),
    )
    third_run_id = sync_database(
        packed(spark, {"S.A": [1], "S.B": [1, 2, 2]}), store, now=january_timestamp(4)
    )

    assert (first_run_id, reordered_run_id) == (
        epoch_millis(january_timestamp(1)),
        None,
    )
    assert manifest(store, first_run_id) == ["CREATE A1", "CREATE B1", "CREATE C1"]
    assert manifest(store, second_run_id) == [
        "CREATE A2",
        "REFERENCE B1",
        "REFERENCE C1",
    ]
    assert manifest(store, third_run_id) == ["CREATE A3", "CREATE B2", "REFERENCE C1"]
    assert read_database_contents(store.as_of(-1)) == {
        "S.A": [2],
        "S.B": [1, 2],
        "S.C": [],
    }
    assert (
        get_file_stats(store.snapshots.path("stored_in=S_2024_01_01"))
        == initial_file_stats
    )
    assert get_call_statuses(store.calls.read()) == ["SYNC BEGIN", "SYNC END"] * 4

    assert audit.check_log_invariants(store.log.read()).first().healthy
    assert set(rows(audit.verify_copies(store.log.read()), "status")) == {("ok",)}
    assert (
        rows(calls.copy_events(store.calls.read(), store.log.read()), "recorded")
        == [(True,)] * 6
    )


def test_edge_case_table_names_do_not_collide(spark, store):
    names = [
        "S.a",
        "S.A",
        "s.A",
        "S.../../up",
        "S.k=v",
        "S.50%",
        "S.Zähler 1",
        "S.[*]",
        "_S._hidden",
        "S.",
        "S." + "ü" * 255,
    ]
    database = {name: [i] for i, name in enumerate(names)} | {
        "S.none": [],
        "S.no ne": [],
    }
    sync_database(packed(spark, database), store)
    assert read_database_contents(store.as_of()) == database
    assert rows(store.as_of().table("S", "[*]")) == [(7,)]


def test_sync_paginates_large_copy_lists(spark, store, monkeypatch):
    monkeypatch.setattr("snapledger.session.PAGE_ROWS", 2)
    monkeypatch.setattr("snapledger.storage.call_log.DETAILS_PER_ROW", 2)
    database = {f"S.T{i}": list(range(i)) for i in range(5)}
    sync_database(packed(spark, database), store)
    assert read_database_contents(store.as_of()) == database
    assert rows(verify_store(store), "status") == [("ok",)] * 5
    assert (
        rows(calls.copy_events(store.calls.read(), store.log.read()), "recorded")
        == [(True,)] * 5
    )


def test_skewed_object_is_written_by_multiple_tasks(
    spark, store, configure, monkeypatch
):
    monkeypatch.setattr("snapledger.session.SMALL_BYTES", 0)
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    listing_df = packed(spark, {"S.HOT": [], "S.COLD": []}).listing
    content_df = spark.range(200_000, numPartitions=8).selectExpr(
        "'S' AS table_schema", "if(id % 5000 = 0, 'COLD', 'HOT') AS table_name", "id"
    )
    sync_database(PackedSource(listing_df, content_df), store)
    assert len(store.as_of().table("S", "HOT").inputFiles()) >= 8
    assert rows(store.log.read(), "table_name", "target_row_count") == [
        ("COLD", 40),
        ("HOT", 199_960),
    ]


def test_run_ids_increase_when_clock_moves_backwards(spark, store):
    first_run_id = sync_database(
        packed(spark, {"S.A": [1]}), store, now=january_timestamp(2)
    )
    assert (
        sync_database(packed(spark, {"S.A": [2]}), store, now=january_timestamp(1))
        == first_run_id + 1
    )


def test_feed_sync_processes_each_request_once_and_full_scan_catches_up(spark, store):
    source = packed(
        spark, {"S.A": [1], "S.B": [2], "S.C": [3]}, altered=january_timestamp(2, 12)
    )
    requests_df = feed(
        spark,
        ("A", 1, january_timestamp(3)),
        ("A", 2, january_timestamp(4)),
        ("B", None, january_timestamp(3)),
        ("GONE", 3, january_timestamp(3)),
    )
    run_id = sync_database(source, store, requests_df, january_timestamp(5))
    columns = (
        "table_name",
        "request_id",
        "curr_schema_name",
        "source_row_count",
        "target_fingerprint",
        "fingerprint_check",
    )
    assert rows(store.manifest(run_id), *columns) == [
        ("A", 2, "S_2024_01_04", 1, None, False)
    ]
    assert sync_database(source, store, requests_df, january_timestamp(6)) is None

    at_high_water_mark_df = feed(spark, ("B", 4, january_timestamp(2, 12)))
    assert (
        sync_database(source, store, at_high_water_mark_df, january_timestamp(7))
        is None
    )
    assert sync_database(
        source,
        store,
        at_high_water_mark_df,
        january_timestamp(7),
        Settings(high_water_mark=False),
    )

    full_scan_run_id = sync_database(source, store, now=january_timestamp(8))
    assert rows(store.manifest(full_scan_run_id), "table_name", "reason") == [
        ("A", "unchecked"),
        ("B", "unchecked"),
        ("C", "new"),
    ]


def test_sync_ignores_requests_for_other_databases(spark, store):
    requests_df = feed(
        spark, ("A", 1, january_timestamp(1)), ("B", 2, january_timestamp(1))
    )
    multi_db_df = requests_df.selectExpr(
        "*", f"if(table_name = 'A', '{store.db_name}', 'OTHER') AS db_name"
    )
    assert manifest(
        store,
        sync_database(packed(spark, {"S.A": [1], "S.B": [2]}), store, multi_db_df),
    ) == ["CREATE A1"]


@pytest.mark.parametrize("may_delete", [True, False])
def test_failed_sync_is_logged_and_orphaned_snapshots_are_never_read(
    spark, store, may_delete
):
    with pytest.raises(OSError, match="connection lost"):
        sync_database(
            with_post_copy_hook(packed(spark, {"S.A": [1]}), fail),
            store,
            now=january_timestamp(1),
        )
    assert store.run_ids() == []
    assert rows(
        calls.failure_causes(store.calls.read()), "err_code", "last_message"
    ) == [("OSError", "connection lost")]

    reopened_store = Store(
        spark, store.root, remove=store.remove if may_delete else None
    )
    run_id = sync_database(
        packed(spark, {"S.A": [1, 2]}), reopened_store, now=january_timestamp(1, 10)
    )
    assert manifest(reopened_store, run_id) == ["CREATE A1"]
    assert read_database_contents(reopened_store.as_of()) == {"S.A": [1, 2]}
    assert stored(reopened_store) == ["S_2024_01_01/A_000001"] * (
        1 if may_delete else 2
    )
    assert unrecorded_copies(reopened_store).count() == (0 if may_delete else 1)


def test_all_copies_are_logged_when_large_sync_fails_before_manifest_commit(
    spark, store
):
    source = packed(spark, {f"S.TABLE_WITH_A_LONG_NAME_{i}": [] for i in range(2100)})
    source.copy = lambda *args: fail()
    with pytest.raises(OSError, match="connection lost"):
        sync_database(source, store)
    assert get_call_statuses(store.calls.read()) == [
        "SYNC BEGIN",
        "SYNC PROGRESS",
        "SYNC PROGRESS",
        "SYNC FAILURE",
    ]
    events_df = calls.copy_events(store.calls.read(), store.log.read())
    assert rows(events_df, "count(*)", "count(DISTINCT source_name)") == [(2100, 2100)]
    assert rows(calls.call_durations(store.calls.read()), "outcome") == [("FAILURE",)]


def test_backfill_logs_scan_failure(spark, store, sample_dir):
    exports = DailyExports.read(spark, sample_dir)
    failing_exports = DailyExports(
        exports.listings,
        exports.rows.selectExpr("*", "string(raise_error('unreadable')) AS extra"),
    )
    with pytest.raises(PySparkException, match="unreadable"):
        backfill(failing_exports, store, time(9))
    assert get_call_statuses(store.calls.read()) == ["SYNC BEGIN", "SYNC FAILURE"]


def test_task_retries_after_partial_writes_do_not_duplicate_rows(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    content_df = spark.range(30_000, numPartitions=2).selectExpr(
        "'S' AS table_schema", "string(id % 2) AS table_name", "id"
    )
    flaky_df = content_df.mapInArrow(fail_on_first_attempt, content_df.schema)
    sync_database(
        PackedSource(
            packed(spark, {"S.0": [], "S.1": []}).listing, flaky_df, clustered=True
        ),
        store,
    )
    assert (
        rows(
            store.log.read(),
            "target_row_count",
            "source_fingerprint = target_fingerprint",
        )
        == [(15_000, True)] * 2
    )


def test_concurrent_syncs_commit_only_first_to_finish(spark, store):
    slow_source = with_post_copy_hook(
        packed(spark, {"S.A": [1]}),
        lambda: sync_database(
            packed(spark, {"S.B": [2]}), store, now=january_timestamp(1)
        ),
    )
    with pytest.raises(ConcurrentWrite):
        sync_database(slow_source, store, now=january_timestamp(2))
    assert read_database_contents(store.as_of()) == {"S.B": [2]}


def test_conflicting_sync_does_not_treat_committed_snapshot_as_orphaned(spark, store):
    slow_source = packed(spark, {"S.A": [1]})
    original_fingerprints = slow_source.fingerprints
    slow_source.fingerprints = (
        lambda: sync_database(
            packed(spark, {"S.A": [2]}), store, now=january_timestamp(1)
        )
        and original_fingerprints()
    )
    with pytest.raises(ConcurrentWrite):
        sync_database(slow_source, store, now=january_timestamp(1, 10))
    assert read_database_contents(store.as_of()) == {"S.A": [2]}


def test_mismatch_between_scan_and_copy_is_detected_and_repaired(spark, store):
    changing_source = packed(spark, {"S.A": [1]})
    changing_source.copy = packed(spark, {"S.A": [2]}).copy
    sync_database(changing_source, store, now=january_timestamp(1))
    sync_database(packed(spark, {"S.A": [1]}), store, now=january_timestamp(2))
    assert rows(
        audit.verify_copies(store.log.read()), "curr_table_version", "status"
    ) == [(1, "content_mismatch"), (2, "ok")]


def test_snapshot_copy_overwrites_orphans_and_rejects_committed_versions(spark, store):
    orphaned_copy = snapshot_copy(
        spark.range(9), store, ("S", "A"), 1, january_timestamp(1)
    )
    record_copies(
        store,
        snapshot_copy(spark.range(3), store, ("S", "A"), 1, january_timestamp(1)),
        january_timestamp(1),
    )
    with pytest.raises(SnapshotAlreadyExists):
        snapshot_copy(spark.range(0), store, ("S", "A"), 1, january_timestamp(1))
    with pytest.raises(SnapshotAlreadyExists):
        record_copies(store, orphaned_copy)
    assert stored(store) == ["S_2024_01_01/A_000001"]
    assert rows(store.as_of().table("S", "A")) == [(0,), (1,), (2,)]
    assert rows(
        store.log.read(),
        "target_row_count",
        "target_bytes > 0",
        "target_commit_ts >= request_ts",
    ) == [(3, True, True)]


def test_verify_store_reports_each_corruption_type(spark, store):
    database = {
        "S.EDITED": [1],
        "S.EMPTY": [],
        "S.FINE": [1],
        "S.LOST": [1],
        "S.SHORT": [1, 2],
        "S.TRUSTED": [1],
    }
    sync_database(packed(spark, database, checked="table_name <> 'TRUSTED'"), store)
    locations = dict(rows(store.log.read(), "table_name", "location"))
    for name in ("EDITED", "LOST", "SHORT", "TRUSTED"):
        store.remove(store.snapshots.path(locations[name]))
        if name != "LOST":
            store.snapshots.write(spark.sql("SELECT 7 AS value"), locations[name])
    assert rows(verify_store(store), "table_name", "found_rows", "status") == [
        ("EDITED", 1, "content_mismatch"),
        ("EMPTY", 0, "ok"),
        ("FINE", 1, "ok"),
        ("LOST", None, "missing"),
        ("SHORT", 1, "row_count_mismatch"),
        ("TRUSTED", 1, "unchecked"),
    ]


def test_store_db_name_is_persisted_and_immutable(spark, workspace):
    sync_database(packed(spark, {}), Store.inside(workspace, db_name="SALES"))
    assert Store.inside(workspace).db_name == "SALES"
    with pytest.raises(ValueError, match="store of SALES"):
        Store.inside(workspace, db_name="STOCK")
