"""Test importing history from a previous installation. The log and its fingerprints are synthetic test data."""

import pytest

from snapledger import adopt_store, compact_store, sync_database, verify_store
from snapledger.errors import (
    ConcurrentWrite,
    RunNotFound,
    SnapshotMissing,
    UnreadableSource,
)
from snapledger.functions.times import epoch_millis
from snapledger.operators.audit import verify_copies
from snapledger.schemas import OBJECT_LOG_SCHEMA
from tests.builders import (
    read_database_contents,
    get_file_stats,
    january_timestamp,
    manifest,
    packed,
    create_dataframe,
    get_call_statuses,
    stored,
)
from tests.compare import rows

EXTERNAL_LOG_SCHEMA = (
    OBJECT_LOG_SCHEMA.replace("db_name string,", "")
    .replace(" int", " string")
    .replace("boolean", "string")
)

# Each entry is (log day, action, table name, snapshot version, snapshot day).
HISTORY = [
    (1, "CREATE", "A", 40, 1),
    (1, "CREATE", "B", 7, 1),
    (2, "CREATE", "A", 41, 2),
    (2, "REFERENCE", "B", 7, 1),
    (3, "CREATE", "A", 42, 3),
    (3, "REFERENCE", "B", 7, 1),
    (4, "DROP", "A", 40, 1),
]


def create_external_log(spark, history=HISTORY):
    entries = [
        {
            "run_id": epoch_millis(january_timestamp(log_day)),
            "create_ts": january_timestamp(log_day),
            "action": action,
            "table_name": table_name,
            "curr_table_version": f"{version:06d}",
            "curr_schema_name": f"S_2024_01_0{snapshot_day}",
        }
        for log_day, action, table_name, version, snapshot_day in history
    ]
    matching_metrics = {
        f"{side}_{metric}": 1
        for side in ("source", "target")
        for metric in ("fingerprint", "row_count")
    }
    return create_dataframe(
        spark,
        EXTERNAL_LOG_SCHEMA,
        entries,
        table_schema="S",
        fingerprint_check="YES",
        **matching_metrics,
    )


@pytest.fixture(scope="module")
def earlier(spark, tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("earlier")
    for table_name, version, day in (("B", 7, 1), ("A", 41, 2), ("A", 42, 3)):
        spark.sql(f"SELECT {version} AS value").write.parquet(
            f"{snapshot_dir}/S_2024_01_0{day}/{table_name}_{version:06d}"
        )
    return str(snapshot_dir)


def test_sync_rollback_and_compaction_continue_from_adopted_history(
    spark, store, earlier, monkeypatch
):
    original_file_stats = get_file_stats(earlier)
    original_commit = store.log.commit

    def commit_and_fail(*args, **kwargs) -> None:
        original_commit(*args, **kwargs)
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(store.log, "commit", commit_and_fail)
        adopt_store(create_external_log(spark), earlier, store)
    adopt_store(create_external_log(spark), earlier, store)
    assert get_call_statuses(store.calls.read()) == [
        "ADOPT BEGIN",
        "ADOPT FAILURE",
        "ADOPT BEGIN",
        "ADOPT END",
    ]
    assert store.run_ids() == [
        epoch_millis(january_timestamp(day)) for day in (1, 2, 3)
    ]
    assert read_database_contents(store.as_of(-1)) == {"S.A": [41], "S.B": [7]}
    assert set(
        rows(verify_store(store), "status")
        + rows(verify_copies(store.log.read()), "status")
    ) == {("ok",)}
    with pytest.raises(RunNotFound, match="compaction"):
        store.as_of(store.run_ids()[0])

    run_id = sync_database(
        packed(spark, {"S.A": [43], "S.B": [7]}), store, now=january_timestamp(5)
    )
    assert manifest(store, run_id) == ["CREATE A43", "REFERENCE B7"]
    compact_store(store, keep=1)
    assert (stored(store), get_file_stats(earlier)) == (
        ["S_2024_01_01/B_000007", "S_2024_01_05/A_000043"],
        original_file_stats,
    )
    with pytest.raises(ConcurrentWrite, match="history of its own"):
        adopt_store(create_external_log(spark), earlier, store)


@pytest.mark.parametrize(
    ("history", "error"),
    [
        (HISTORY[:-1], SnapshotMissing),
        ([*HISTORY, (3, "CREATE", "A", 41, 2)], UnreadableSource),
    ],
    ids=["live snapshot missing", "object listed twice"],
)
def test_rejects_inconsistent_history(spark, store, earlier, history, error):
    with pytest.raises(error):
        adopt_store(create_external_log(spark, history), earlier, store)
    assert (store.run_ids(), stored(store)) == ([], [])
