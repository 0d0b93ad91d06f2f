"""Tests that streaming results are unaffected by micro-batch boundaries or a crash after any commit."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from snapledger import Settings
from snapledger.operators.fingerprints import group_fingerprints
from snapledger.queries import streams
from snapledger.queries.defaults import EXPORT_TIME
from snapledger.schemas import (
    CHANGE_FEED_SCHEMA,
    OBJECT,
    RUN_LOG_SCHEMA,
    SOURCE_OBJECTS_SCHEMA,
    WORKER_SLOTS_SCHEMA,
)
from snapledger.session import create_small_df
from snapledger.sources.records import read_table, stream_table
from snapledger.storage.tables import BatchTable
from snapledger.streaming.job import StreamJob
from snapledger.streaming.listings import ContinuousSync
from snapledger.streaming.registers import RollingFingerprints
from snapledger.streaming.requests import RequestIntake
from snapledger.streaming.workers import WorkerMonitor
from tests.builders import read_database_contents, january_timestamp, create_dataframe
from tests.compare import assert_matches_sql, rows


@pytest.mark.parametrize(
    ("name", "instalments"),
    [
        ("stream_requests", 1),
        ("stream_requests", 12),
        ("stream_worker_timeouts", 1),
        ("stream_worker_timeouts", 12),
    ],
)
def test_results_are_independent_of_batch_boundaries(
    spark, awkward_dir, name, instalments
):
    result_df = getattr(streams, name)(spark, awkward_dir, instalments)
    assert_matches_sql(result_df, getattr(streams, f"{name.upper()}_SQL"), awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_requests",
        "stream_worker_timeouts",
        "stream_delivery_windows",
        "stream_sync_from_listings",
    ],
)
def test_output_is_exactly_once_with_crash_after_each_commit(
    spark, awkward_dir, monkeypatch, name
):
    original_commit = BatchTable.commit
    original_catch_up = StreamJob.catch_up
    crash_counter = count()

    def commit_and_crash(*args, **kwargs) -> None:
        original_commit(*args, **kwargs)
        raise OSError("connection lost")

    def catch_up_with_restarts(job: StreamJob, *inputs) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "commit", commit_and_crash)
            while True:
                try:
                    return original_catch_up(job, *inputs)
                except StreamingQueryException as error:
                    assert "connection lost" in str(error) and next(crash_counter) < 20

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_restarts)
    assert_matches_sql(
        getattr(streams, name)(spark, awkward_dir),
        getattr(streams, f"{name.upper()}_SQL"),
        awkward_dir,
    )
    assert next(crash_counter) >= streams.INSTALMENTS


def test_intake_deduplicates_with_state_store_and_reads_only_current_batch(
    spark, workspace
):
    job = RequestIntake(spark, workspace.path("job"), remove=workspace.remove)
    polls_dir = workspace.path("polls")
    workspace.make_folder(polls_dir)
    query = job.start(
        spark.readStream.schema(CHANGE_FEED_SCHEMA).parquet(polls_dir),
        every="50 milliseconds",
    )
    written_counts = []
    try:
        for poll_index in range(4):
            # Generate hash-distributed IDs: one duplicate from each earlier poll, plus 500 new ones.
            sequence_ids = [
                *range(0, 500 * poll_index, 500),
                *range(500 * poll_index, 500 * poll_index + 500),
            ]
            requests = [
                {"request_id": sequence_id * 0x9E3779B97F4A7C15 % 2**63}
                for sequence_id in sequence_ids
            ]
            defaults = dict.fromkeys(OBJECT, "X") | {
                "request_ts": january_timestamp(1),
                "polled_ts": january_timestamp(1, poll_index),
            }
            create_dataframe(spark, CHANGE_FEED_SCHEMA, requests, **defaults).coalesce(
                1
            ).write.parquet(polls_dir, "append")
            query.processAllAvailable()
            table = BatchTable(
                spark, workspace.path("job/requests"), CHANGE_FEED_SCHEMA
            )
            new_batches = [
                batch
                for batch in table.batches()
                if workspace.exists(table.folder(batch))
            ]
            written_counts.append(table.read(new_batches).count())
            # Delete the output so that any later batch that tries to read it fails.
            workspace.remove(workspace.path("job/requests/data"))
        progress = [
            batch for batch in query.follower.recentProgress if batch.numInputRows
        ]
    finally:
        query.stop()
    assert written_counts == [500] * 4 and not spark.streams.active
    assert sum(batch.numInputRows for batch in progress) == 2006
    state_metrics = progress[-1].stateOperators[0]
    assert (
        state_metrics.numRowsTotal == 2000
        and "rocksdbGetCount" in state_metrics.customMetrics
    )
    assert [
        len(workspace.names(workspace.path(f"job/{name}")))
        for name in ("screened", "marks/data")
    ] == [0, 2]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_intake_raises_when_deduplication_state_is_missing(spark, workspace):
    BatchTable(spark, workspace.path("job/requests"), CHANGE_FEED_SCHEMA).append(
        create_small_df(spark, [], CHANGE_FEED_SCHEMA), 0
    )
    polls_df = spark.readStream.schema(CHANGE_FEED_SCHEMA).parquet(workspace.root)
    with pytest.raises(ValueError, match="state with their ids"):
        RequestIntake(spark, workspace.path("job")).catch_up(polls_df)


def test_multi_file_table_is_streamed_in_place(spark, workspace, awkward_dir):
    read_table(spark, awkward_dir, "object_log").repartition(5).write.parquet(
        workspace.path("object_log.parquet")
    )
    assert_matches_sql(
        streams.stream_live_snapshots(spark, workspace.root),
        streams.STREAM_LIVE_SNAPSHOTS_SQL,
        awkward_dir,
    )


def test_step_processes_one_batch_and_resumes_from_checkpoint(
    spark, workspace, awkward_dir
):
    source_df = read_table(spark, awkward_dir, "source_rows")
    source_df.repartition("seen_on").write.partitionBy("seen_on").parquet(
        workspace.path("source_rows.parquet")
    )
    stream = stream_table(spark, workspace.root, "source_rows", batches=2)
    day_counts = []
    for _ in range(3):
        job = RollingFingerprints(spark, workspace.path("job"))
        job.step(stream)
        day_counts.append(len(set(rows(job.result(), "seen_on"))))
    assert day_counts == [2, 4, 4]
    assert rows(job.result(), "sum(row_count)") == [(source_df.count(),)]


def test_state_partitions_match_default_parallelism_and_conf_is_unchanged(
    spark, workspace, awkward_dir, configure
):
    read_table(spark, awkward_dir, "source_rows").write.parquet(
        workspace.path("source_rows.parquet")
    )
    configure({"spark.sql.shuffle.partitions": "5000"})
    RollingFingerprints(spark, workspace.path("job")).catch_up(
        stream_table(spark, workspace.root, "source_rows", 1)
    )
    partitions = [
        name
        for name in workspace.names(workspace.path("job/progress/state/0"))
        if name.isdigit()
    ]
    assert len(partitions) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_streaming_fingerprints_match_full_scan(spark, awkward_dir):
    columns = ("table_schema", "table_name", "seen_on", "fingerprint")
    expected_df = group_fingerprints(
        read_table(spark, awkward_dir, "source_rows"), columns[:3]
    )
    assert rows(streams.stream_fingerprints(spark, awkward_dir), *columns) == rows(
        expected_df, *columns
    )


def test_slot_outcomes_are_emitted_as_call_log_advances(spark, workspace):
    job = WorkerMonitor(spark, workspace.path("job"))
    defaults = {"db_name": "D", "scheduler_session_id": 1, "method": "W"}

    def process_batch(
        batch_id: int,
        slots: list[tuple[int, float]],
        calls: list[tuple[int, float, int, str]],
    ) -> list[tuple]:
        slot_rows = [
            {"partition_id": p, "create_ts": january_timestamp(1) + timedelta(hours=h)}
            for p, h in slots
        ]
        call_rows = [
            {
                "partition_id": p,
                "create_ts": january_timestamp(1) + timedelta(hours=h),
                "log_id": log_id,
                "status": status,
            }
            for p, h, log_id, status in calls
        ]
        batch_df = job.transform(
            create_dataframe(spark, WORKER_SLOTS_SCHEMA, slot_rows, **defaults),
            create_dataframe(spark, RUN_LOG_SCHEMA, call_rows, **defaults),
        )
        job.absorb(batch_df, batch_id)
        return rows(job.result(), "partition_id", "outcome")

    assert process_batch(0, [(1, 0), (2, 0)], [(1, 1, 9, "END")]) == []
    assert process_batch(
        1, [], [(1, 1, 8, "FAILURE"), (3, 2, 7, "END"), (9, 3, 6, "BEGIN")]
    ) == [(1, "FAILURE")]
    assert process_batch(2, [(3, 1.5), (4, 2)], [(9, 3.5, 5, "BEGIN")]) == [
        (1, "FAILURE"),
        (2, "TIMEOUT"),
        (3, "END"),
    ]
    job.finish()
    job.finish()
    assert rows(job.result(), "partition_id", "outcome")[3:] == [(4, "TIMEOUT")]


def test_daily_listings_can_span_multiple_batches(spark, workspace, store):
    day1 = january_timestamp(1).date()
    day2 = january_timestamp(2).date()
    export_rows = [
        ("S", "A", day1, 1),
        ("S", "B", day1, 2),
        ("S", "A", day2, 1),
        ("S", "B", day2, 3),
    ]
    content_df = create_small_df(
        spark,
        export_rows,
        "table_schema string, table_name string, seen_on date, value int",
    )
    job = ContinuousSync(
        store, workspace.path("job"), content_df, EXPORT_TIME, Settings(keep_runs=1)
    )
    listings = [{"table_name": name, "seen_on": day} for _, name, day, _ in export_rows]
    for batch_id, batch in enumerate([listings[:1], listings[1:]]):
        job.absorb(
            create_dataframe(
                spark,
                SOURCE_OBJECTS_SCHEMA,
                batch,
                table_schema="S",
                table_type="BASE TABLE",
            ),
            batch_id,
        )
    assert rows(job.result(), "table_name", "version", "last_seen_on") == [
        ("A", 1, day2),
        ("B", 2, day2),
    ]
    assert read_database_contents(job.database()) == {"S.A": [1], "S.B": [3]}
