"""Tests report queries on small synthetic datasets against hand-computed expected rows."""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

import pytest

from snapledger.queries import audit, calls, history, publishing, retention, streams
from snapledger.schemas import RECORD_TABLE_SCHEMAS
from tests.builders import january_timestamp, create_dataframe
from tests.compare import rows

ACTIONS = {"+": "CREATE", "=": "REFERENCE", "-": "DROP"}


@pytest.fixture
def report(spark, workspace) -> Callable[..., list[tuple]]:
    """Return a function that queries tables given as lists of dicts and collects selected columns with UTC times."""

    def run_report(query: Callable, columns: str, **tables: list[dict]) -> list[tuple]:
        for name, records in tables.items():
            df = create_dataframe(
                spark,
                RECORD_TABLE_SCHEMAS[name],
                records,
                db_name="D",
                table_schema="S",
                curr_schema_name="N",
            )
            df.coalesce(1).write.parquet(workspace.path(f"{name}.parquet"))
        result_rows = rows(query(spark, workspace.root), *columns.split())
        return [
            tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
            for row in result_rows
        ]

    return run_report


def logged(run_id: int, entries: str, **values: object) -> list[dict]:
    """Build log rows from entries such as ``+A2``: ``+`` create, ``=`` reference or ``-`` drop, object A, version 2."""
    return [
        {
            "run_id": run_id,
            "action": ACTIONS[entry[0]],
            "table_name": entry[1],
            "curr_table_version": int(entry[2:]),
        }
        | values
        for entry in entries.split()
    ]


def at(seconds: float) -> datetime:
    return january_timestamp(1) + timedelta(seconds=seconds)


def build_call_log(*entries: tuple[int, float, str], **values: object) -> list[dict]:
    common_fields = {"session_id": 1, "method": "SYNC"} | values
    return [
        {"log_id": log_id, "create_ts": at(seconds), "status": status} | common_fields
        for log_id, seconds, status in entries
    ]


def test_intact_runs_are_numbered_and_span_only_commits_after_last_dropped_commit(
    report,
):
    log = [
        *logged(1, "+B1", target_commit_ts=at(1)),
        *logged(2, "+A1", target_commit_ts=at(2)),
        *logged(2, "=B1", target_commit_ts=at(1)),
        *logged(3, "+A2", target_commit_ts=at(3)),
        *logged(3, "+B2", target_commit_ts=at(2)),
        *logged(3, "+C1", target_commit_ts=at(4)),
        *logged(4, "-A1", target_commit_ts=at(2)),
        *logged(5, "=A1", target_commit_ts=at(2)),
    ]
    assert report(
        history.intact_runs, "run_id selector begin_ts end_ts", object_log=log
    ) == [
        (1, -1, None, None),
        (3, 0, at(3), at(4)),
    ]


def test_run_summary_counts_copies_and_reuse_and_retains_fourteen_runs(report):
    log = [
        *logged(1, "+A1", target_bytes=10, target_commit_ts=at(5)),
        *logged(1, "+A1", table_schema="s", target_commit_ts=at(3)),
        *(
            row
            for run_id in range(2, 16)
            for row in logged(run_id, "=A1", target_bytes=10, target_commit_ts=at(5))
        ),
        *logged(16, "-A1", target_bytes=10),
    ]
    columns = """run_id objects_copied objects_referenced bytes_copied bytes_reused schemas_covered
                 first_commit_ts last_commit_ts retained"""
    assert report(history.run_summary, columns, object_log=log) == [
        (1, 2, 0, 10, 0, 2, at(3), at(5), False),
        *((run_id, 0, 1, 0, 10, 1, None, None, True) for run_id in range(2, 16)),
    ]


def test_diff_runs_compares_with_seven_runs_earlier_or_first_run(report):
    log = [
        *(row for run_id in range(1, 10) for row in logged(run_id, "=K1")),
        *logged(2, "+A1 +R1", target_row_count=10),
        *logged(9, "=A1 +A3", target_row_count=4),
        *logged(9, "+N1"),
        *logged(10, "-A1"),
        *logged(5, "+A1", db_name="YOUNG"),
        *logged(6, "+A2", db_name="YOUNG", target_row_count=1),
    ]
    columns = "db_name table_name old_run_id new_run_id difference old_version new_version row_change"
    assert report(history.diff_runs, columns, object_log=log) == [
        ("D", "A", 2, 9, "changed", 1, 3, -6),
        ("D", "N", 2, 9, "added", None, 1, 0),
        ("D", "R", 2, 9, "removed", 1, None, -10),
        ("YOUNG", "A", 5, 6, "changed", 1, 2, 1),
    ]


def test_trace_missing_objects_reports_first_missing_stage(report):
    snapshot_names = ["B_000001", "C_1234567", "D_000002", "E_000001_000002", "A_12345"]
    catalog = [
        *({"layer": "source", "table_name": name} for name in "ABCDd"),
        *(
            {"layer": "store", "table_schema": "S_2024_01_01", "table_name": name}
            for name in snapshot_names
        ),
        *({"layer": "published", "table_name": name} for name in "CD"),
        {
            "layer": "source",
            "table_schema": "INFORMATION_SCHEMA",
            "table_name": "TABLES",
        },
    ]
    grants = [{"privilege": "SELECT", "table_name": "d"}, {"privilege": "USAGE"}]
    columns = "upper_name in_source in_store in_published granted first_missing"
    assert report(
        audit.trace_missing_objects,
        columns,
        catalog_tables=catalog,
        share_grants=grants,
    ) == [
        ("A", True, False, False, False, "snapshot"),
        ("B", True, True, False, False, "view"),
        ("C", True, True, True, False, "grant"),
        ("D", True, True, True, True, "none"),
        ("E_000001", False, True, False, False, "source"),
    ]


def test_reconcile_store_reports_each_status(report):
    log = [
        *logged(1, "+A1 +M1 +K1 +U1 +G1 +V1", target_row_count=5),
        *logged(2, "-U1 -G1", target_row_count=5),
    ]
    catalog = [
        {
            "layer": "store",
            "table_schema": "N",
            "table_name": f"{name}_000001",
            "row_count": count,
        }
        for name, count in {"A": 6, "K": 5, "U": 5, "O": 1, "V": None}.items()
    ]
    columns = "stored_name status logged_rows stored_rows"
    assert report(
        audit.reconcile_store, columns, object_log=log, catalog_tables=catalog
    ) == [
        ("A_000001", "altered", 5, 6),
        ("K_000001", "ok", 5, 5),
        ("M_000001", "missing", 5, None),
        ("O_000001", "orphan", None, 1),
        ("U_000001", "undeleted", 5, 5),
        ("V_000001", "ok", 5, None),
    ]


def test_redundant_copies_match_latest_prior_version(report):
    same_metadata = {"source_commit_ts": at(0), "target_row_count": 3}
    log = [
        *logged(1, "+A1", target_fingerprint=7),
        *logged(2, "+A2", target_fingerprint=7, **same_metadata),
        *logged(3, "+A3", target_fingerprint=8, **same_metadata),
        *logged(4, "+A4", target_fingerprint=7),
        *logged(5, "+A5", **same_metadata),
        *logged(6, "+A6", target_fingerprint=8, **same_metadata),
        *logged(7, "+A7 +B1"),
        *logged(8, "+A8 =B1"),
    ]
    assert report(
        retention.redundant_copies,
        "curr_table_version matched_version evidence kind",
        object_log=log,
    ) == [
        (2, 1, "by_fingerprint", "repeat"),
        (4, 2, "by_fingerprint", "return"),
        (5, 3, "by_metadata", "return"),
        (6, 5, "by_metadata", "repeat"),
    ]


def test_call_durations_pairs_begin_with_next_event_and_breaks_ties_by_log_id(report):
    log = [
        *build_call_log(
            (9, 0, "END"),
            (8, 1, "BEGIN"),
            (7, 1.2, "PROGRESS"),
            (6, 2.0019, "END"),
            (1, 3, "BEGIN"),
        ),
        *build_call_log(
            (2, 4, "BEGIN"), (3, 4, "FAILURE"), (5, 5, "BEGIN"), (4, 5, "END")
        ),
        *build_call_log((10, 6, "END"), method="sync"),
    ]
    assert report(
        calls.call_durations, "log_id outcome end_ts duration_ms", run_log=log
    ) == [
        (1, "UNFINISHED", None, None),
        (2, "FAILURE", at(4), 0),
        (5, "UNFINISHED", None, None),
        (8, "END", at(2.0019), 1001),
    ]


def test_outages_span_sessions_until_sync_succeeds(report):
    log = [
        *build_call_log(
            (5, 0, "FAILURE"), (1, 9.9, "FAILURE"), (2, 9.9, "END"), (3, 9.9, "FAILURE")
        ),
        *build_call_log((6, 1, "BEGIN"), (7, 2, "FAILURE"), session_id=2),
        *build_call_log((8, 3, "END"), method="REFRESH"),
    ]
    assert report(
        calls.sync_outages,
        "first_log_id failure_count recovered_ts outage_seconds",
        run_log=log,
    ) == [
        (3, 1, None, None),
        (5, 3, at(9.9), 9),
    ]


def test_latest_worker_status_applies_only_if_logged_after_slot_creation(report):
    worker = {"scheduler_session_id": 1, "method": "WORKER_SYNC", "session_id": 77}
    assignments = [(1, 0), (1, 5), (2, 0), (3, 0), (4, 0)]
    slots = [
        worker | {"partition_id": partition, "create_ts": at(seconds)}
        for partition, seconds in assignments
    ]
    log = [
        *build_call_log((2, 5, "END"), (1, 5, "FAILURE"), partition_id=1, **worker),
        *build_call_log((3, 1, "BEGIN"), (4, 2, "end"), partition_id=2, **worker),
        *build_call_log((6, 1, "END"), (5, 2, "FAILURE"), partition_id=3, **worker),
    ]
    columns = "partition_id create_ts status worker_session_id status_ts"
    assert report(
        calls.latest_worker_status, columns, worker_slots=slots, run_log=log
    ) == [
        (1, at(0), "END", 77, at(5)),
        (1, at(5), "WAIT TO COMPLETE", 0, None),
        (2, at(0), "BEGIN", 77, at(1)),
        (3, at(0), "FAILURE", 77, at(2)),
        (4, at(0), "WAIT TO COMPLETE", 0, None),
    ]


def test_storage_timeline_counts_each_snapshot_once_until_first_drop(report):
    log = [
        *logged(1, "+A1 =B1", target_bytes=10, create_ts=january_timestamp(1, 23)),
        *logged(2, "+A2", create_ts=january_timestamp(2, 0)),
        *logged(2, "=B1", target_bytes=99, create_ts=january_timestamp(2, 0)),
        *logged(3, "-A1 -Z1", target_bytes=55, create_ts=january_timestamp(4)),
        *logged(4, "-A1", create_ts=january_timestamp(5)),
    ]
    columns = "log_date bytes_added bytes_removed snapshots_held bytes_held"
    assert report(retention.storage_timeline, columns, object_log=log) == [
        (date(2024, 1, 1), 20, 0, 2, 20),
        (date(2024, 1, 2), 0, 0, 3, 20),
        (date(2024, 1, 4), 0, 10, 2, 10),
        (date(2024, 1, 5), 0, 0, 2, 10),
    ]


def test_grants_are_added_and_revoked_to_match_published_views(report):
    views = [{"layer": "published", "table_name": name} for name in "AB"] + [
        {"layer": "source", "table_name": "C"}
    ]
    grants = [{"privilege": "SELECT", "table_name": name} for name in "AAb"]
    grants.append({"privilege": "USAGE", "table_schema": "OLD"})
    columns = "operation privilege table_schema table_name"
    assert report(
        publishing.plan_share_grants, columns, catalog_tables=views, share_grants=grants
    ) == [
        ("grant", "SELECT", "S", "B"),
        ("grant", "USAGE", "S", None),
        ("revoke", "SELECT", "S", "b"),
        ("revoke", "USAGE", "OLD", None),
    ]


def test_stream_requests_drops_incomplete_late_and_duplicate_requests(report):
    def build_request(
        poll_hour: int,
        request_id: int | None,
        seconds: int,
        name: str | None = "A",
        **values: object,
    ) -> dict:
        timestamps = {
            "polled_ts": january_timestamp(2, poll_hour),
            "request_ts": at(seconds),
        }
        return {"request_id": request_id, "table_name": name} | timestamps | values

    feed = [
        *(
            build_request(1, 1, 7200, name, bytes=size)
            for name, size in [("B", 1), ("A", None), ("A", 9), ("A", 9)]
        ),
        build_request(1, 2, 0),
        build_request(1, None, 99_000),
        build_request(1, 3, 99_000, None),
        build_request(2, 1, 7000),
        build_request(2, 4, 3600),
        build_request(2, 5, 3599),
        build_request(2, 5, 0, db_name="QUIET"),
        build_request(3, 5, 7000),
    ]
    assert report(
        streams.stream_requests,
        "db_name request_id table_name bytes request_ts",
        change_feed=feed,
    ) == [
        ("D", 1, "A", 9, at(7200)),
        ("D", 2, "A", None, at(0)),
        ("D", 4, "A", None, at(3600)),
        ("D", 5, "A", None, at(7000)),
        ("QUIET", 5, "A", None, at(0)),
    ]


def test_audit_counts_each_log_invariant_violation(report):
    histories = {
        "created twice": ["+A1", "+A1"],
        "gap": ["+A1 +B2", "+A3 =B2"],
        "healthy": ["+A1", "+A2 +B1", "-A1", "=A2 +B2"],
        "listed after drop": ["+A1", "-A1", "=A1", "=A1"],
        "manifests": ["+A1 +B1", "=B1", "=A1 =B1 +B2"],
        "no create": ["=A1 +B2", "-B1"],
    }
    runs = [
        logged(n, run, db_name=name)
        for name, entries in histories.items()
        for n, run in enumerate(entries, 1)
    ]
    log = [row for run in runs for row in run]
    assert report(audit.audit_log_invariants, "*", object_log=log) == [
        ("created twice", 0, 1, 0, 0, 0, False),
        ("gap", 0, 0, 0, 2, 0, False),
        ("healthy", 0, 0, 0, 0, 0, True),
        ("listed after drop", 0, 0, 2, 0, 0, False),
        ("manifests", 0, 0, 0, 0, 2, False),
        ("no create", 2, 0, 0, 0, 0, False),
    ]
