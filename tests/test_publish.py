"""Tests for consumer-facing behavior: publishing, rollback, replication and the ``run_method`` entry point."""

import shutil

import pytest
from pyspark.errors import AnalysisException

from snapledger import (
    Store,
    Target,
    compact_store,
    create_views,
    publish_run,
    replicate_store,
    run_method,
    sync_database,
)
from snapledger.errors import (
    ConcurrentWrite,
    ObjectNotFound,
    RunNotFound,
    SnapshotMissing,
    UnknownMethod,
)
from snapledger.operators.calls import call_audit_trail, search_run_log
from snapledger.operators.publishing import check_published_run_health
from tests.builders import (
    read_database_contents,
    get_file_stats,
    january_timestamp,
    local_path,
    packed,
    get_call_statuses,
    stored,
)
from tests.compare import rows

OLDEST_CONTENTS = {"S.A": [1], "S.B": [1], "S.C": []}
LATEST_CONTENTS = {"S.A": [3], "S.B": [2], "S.C": [], "T.D": [4]}


def fail(*arguments, **keywords):
    raise OSError("connection lost")


def test_publish_is_zero_copy_and_leaves_read_only_store_unchanged(
    spark, three_runs, target
):
    stats_before = get_file_stats(three_runs.root)
    assert (
        publish_run(Store(spark, three_runs.root, read_only=True), target)
        == three_runs.run_ids()[-1]
    )
    assert read_database_contents(target.published()) == LATEST_CONTENTS
    assert all(
        "/store/snapshots/" in file
        for file in target.published().table("S", "A").inputFiles()
    )
    assert get_file_stats(three_runs.root) == stats_before
    assert rows(target.object_log()) == rows(three_runs.log.read())
    assert get_call_statuses(target.store_calls()) == ["SYNC BEGIN", "SYNC END"] * 3
    assert get_call_statuses(target.calls()) == ["REFRESH BEGIN", "REFRESH END"]
    with pytest.raises(ObjectNotFound):
        target.published().table("S", "a")


def test_rollback_replaces_only_schemas_in_selected_run(spark, three_runs, target):
    sync_database(packed(spark, {"S.LATE": [9]}), three_runs, now=january_timestamp(5))
    publish_run(three_runs, target)
    published_before = target.published()
    publish_run(three_runs, target, selector=three_runs.run_ids()[0])
    assert read_database_contents(target.published()) == OLDEST_CONTENTS | {"T.D": [4]}
    assert read_database_contents(published_before) == LATEST_CONTENTS | {"S.LATE": [9]}


@pytest.mark.parametrize("selector", [-3, 1])
def test_unknown_run_leaves_published_data_unchanged(three_runs, target, selector):
    publish_run(three_runs, target)
    with pytest.raises(RunNotFound):
        publish_run(three_runs, target, selector)
    assert read_database_contents(target.published()) == LATEST_CONTENTS
    assert get_call_statuses(target.calls())[-1] == "REFRESH FAILURE"


def test_refresh_failing_before_switch_leaves_published_data_unchanged(
    three_runs, target, monkeypatch
):
    publish_run(three_runs, target, selector=-2)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(target, "switch", fail)
        publish_run(three_runs, target)
    assert read_database_contents(target.published()) == OLDEST_CONTENTS
    publish_run(three_runs, target)
    assert read_database_contents(target.published()) == LATEST_CONTENTS
    assert len(list(local_path(target.root).glob("published/data/*"))) == 2


def test_unpinned_views_dangling_after_compaction_are_reported_and_fail_on_read(
    spark, three_runs, target
):
    publish_run(Store(spark, three_runs.root, read_only=True), target, selector=-2)
    compact_store(three_runs, keep=1)
    health_df = check_published_run_health(target.calls(), target.object_log())
    assert rows(health_df, "runs_behind", "view_count", "dangling_views") == [(2, 3, 2)]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_database_contents(target.published())


def test_colocated_store_and_target_can_be_relocated(spark, workspace, three_runs):
    publish_run(three_runs, Target(spark, three_runs.root))
    shutil.copytree(
        local_path(three_runs.root), local_path(workspace.path("new place"))
    )
    workspace.remove(three_runs.root)
    moved_target = Target.inside(workspace, "new place")
    assert read_database_contents(moved_target.published()) == LATEST_CONTENTS
    assert moved_target.object_log().count() == 10


def test_catalog_views_reflect_published_run(spark, store, target):
    sync_database(packed(spark, {"S.RATES": [1]}), store)
    database = {
        "S.RATES": [2],
        "S.rates": [3],
        "S.P/L": [4],
        "S.P_L": [5],
        "Field Notes.Zähler": [],
    }
    sync_database(packed(spark, database), store)
    publish_run(store, target)
    mapping_df = create_views(target.published(), "shared_")
    views = dict(
        rows(
            mapping_df,
            "table_schema || '.' || table_name",
            "view_schema || '.' || view_name",
        )
    )
    assert (views["S.RATES"], views["S.P_L"]) == ("shared_s.rates", "shared_s.p_l")
    assert {
        name: [value for (value,) in rows(spark.table(view))]
        for name, view in views.items()
    } == database

    publish_run(store, target, selector=-1)
    create_views(target.published(), "shared_")
    assert rows(spark.sql("SHOW VIEWS IN shared_s"), "viewName") == [("rates",)]
    assert rows(spark.sql("SELECT * FROM shared_s.rates")) == [(1,)]


def test_refresh_updates_catalog_views_and_exposes_both_logs(
    spark, workspace, three_runs
):
    def get_action_counts() -> list[tuple]:
        return rows(
            spark.sql(
                "SELECT action, count(*) FROM live_ledger_logs.remote_object_log GROUP BY action"
            )
        )

    target_dir = workspace.path("target")
    publish_run(three_runs, Target(spark, target_dir, catalog_prefix="live_"))
    assert (rows(spark.table("live_s.a")), get_action_counts()) == (
        [(3,)],
        [("CREATE", 7), ("REFERENCE", 3)],
    )
    publish_run(three_runs, Target(spark, target_dir), selector=-1)
    assert rows(spark.table("live_s.a")) == [(2,)]

    compact_store(three_runs, keep=1)
    three_runs.log.stage(three_runs.log.read(), 1)
    assert (rows(spark.table("live_s.a")), get_action_counts()) == (
        [(2,)],
        [("CREATE", 7), ("DROP", 1), ("REFERENCE", 3)],
    )
    assert rows(spark.table("live_ledger_logs.remote_log")) == rows(
        three_runs.calls.read()
    )
    with pytest.raises(ValueError, match="under the prefix live_"):
        Target(spark, target_dir, catalog_prefix="other_")


def test_refresh_logs_each_object_and_schema(three_runs, target):
    publish_run(three_runs, target)
    assert rows(search_run_log(target.calls(), " publish "), "matching_lines") == [(6,)]
    matches_df = search_run_log(target.calls(), "t.d")
    assert rows(matches_df, "substr(first_line, 10)") == [
        ("PUBLISH T.D FROM T_2024_01_04.D_000001",)
    ]


def test_call_logs_provide_per_object_audit_trail(spark, store, target):
    for day in (1, 2):
        sync_database(
            packed(spark, {"S.UP TO v1.2": [day]}), store, now=january_timestamp(day)
        )
    publish_run(store, target)
    compact_store(store, keep=1)
    assert rows(
        call_audit_trail(store.calls.read().union(target.calls())),
        "method",
        "event",
        "subject",
        "object_name",
    ) == [
        ("COMPACT", "drop", "S_2024_01_01.UP TO v1.2_000001", None),
        ("COMPACT", "drop_namespace", "S_2024_01_01", None),
        ("REFRESH", "switch", "S", None),
        ("REFRESH", "view", "S_2024_01_02.UP TO v1.2_000002", "S.UP TO v1.2"),
        ("SYNC", "copy", "S_2024_01_01.UP TO v1.2_000001", "S.UP TO v1.2"),
        ("SYNC", "copy", "S_2024_01_02.UP TO v1.2_000002", "S.UP TO v1.2"),
    ]


def test_run_with_missing_snapshot_is_not_published(three_runs, target):
    three_runs.remove(three_runs.snapshots.path("stored_in=T_2024_01_04"))
    with pytest.raises(SnapshotMissing, match="D_000001"):
        publish_run(three_runs, target)
    assert read_database_contents(target.published()) == {}


def test_replication_is_incremental_and_propagates_deletions(
    spark, workspace, three_runs
):
    replica = Store.inside(workspace, "replica")
    compact_store(three_runs, keep=2)
    replicate_store(three_runs, replica)
    assert stored(replica) == stored(three_runs)

    stats_before = get_file_stats(replica.snapshots.path("stored_in=S_2024_01_04"))
    sync_database(packed(spark, {"T.D": [5]}), three_runs, now=january_timestamp(5))
    compact_store(three_runs, keep=1)
    replicate_store(three_runs, replica)
    assert stored(replica) == stored(three_runs)
    assert (
        get_file_stats(replica.snapshots.path("stored_in=S_2024_01_04")) == stats_before
    )
    assert rows(replica.log.read().drop("location")) == rows(
        three_runs.log.read().drop("location")
    )
    assert rows(replica.calls.read()) == rows(three_runs.calls.read())
    workspace.remove(three_runs.root)
    assert read_database_contents(replica.as_of()) == LATEST_CONTENTS | {"T.D": [5]}


def test_replication_retry_does_not_duplicate_rows(
    spark, workspace, three_runs, monkeypatch
):
    replica = Store(spark, workspace.path("replica"))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(replica.log, "commit", fail)
        replicate_store(three_runs, replica)
    replicate_store(three_runs, replica)
    assert read_database_contents(replica.as_of()) == LATEST_CONTENTS


def test_replication_rejects_store_with_divergent_history(spark, workspace, three_runs):
    other_store = Store.inside(workspace, "other")
    sync_database(packed(spark, {"S.A": [7]}), other_store, now=january_timestamp(9))
    with pytest.raises(ConcurrentWrite):
        replicate_store(three_runs, other_store)


def test_run_method_logs_and_rejects_unknown_methods(store):
    with pytest.raises(UnknownMethod):
        run_method("sync", 4, None, store)
    assert rows(
        store.calls.read(), "method", "status", "message LIKE '%no such method%'"
    ) == [("sync", "FAILURE", True)]
