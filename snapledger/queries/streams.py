"""Streaming jobs, backfilled from stored tables.

Each table is streamed in full over several micro-batches, with the query stopping and restarting from its checkpoint
along the way. Tables with enough files are read in place. Tables that must arrive in time order, or have too few
files, are first split into batches (``instalments``).
"""

from datetime import time

from pyspark.sql import DataFrame, SparkSession

from snapledger.queries.defaults import EXPORT_TIME, NIGHTLY_TIME, PROVIDER
from snapledger.queries.lifecycle import compute_control_totals
from snapledger.queries.terms_sql import (
    OBJECT_DAY_WINDOW,
    COMPLETE_REQUEST_PREDICATE,
    CONTENT_CTES,
    DAILY_SYNC_CTES,
    LOG_CTES,
    LATEST_DELIVERY_ORDER,
    SNAPSHOT_KEY,
    eastern_to_utc_sql,
)
from snapledger.schemas import NAME_KEY
from snapledger.sources.packed import DailyExports
from snapledger.sources.records import read_table, stream_table
from snapledger.sources.replay import TableReplay
from snapledger.storage.files import Workspace
from snapledger.storage.store import Store
from snapledger.streaming.job import StreamJob
from snapledger.streaming.listings import ContinuousSync
from snapledger.streaming.registers import (
    DeliveryWindows,
    LatestDeliveries,
    LiveSnapshots,
    RollingFingerprints,
)
from snapledger.streaming.requests import RequestIntake
from snapledger.streaming.workers import WorkerMonitor

INSTALMENTS = 3


def stream_requests(
    spark: SparkSession, data_dir: str, instalments: int = INSTALMENTS
) -> DataFrame:
    """Ingest change requests, drop duplicate and late records, and write the rest as the feed for the next sync."""
    workspace = Workspace(spark, "request-intake")
    job = RequestIntake(spark, workspace.path("job"), remove=workspace.remove)
    _replay_tables(
        job, workspace, data_dir, ["change_feed"], instalments, order_by="polled_ts"
    )
    return job.result()


STREAM_REQUESTS_SQL = f"""
WITH complete AS (FROM change_feed WHERE {COMPLETE_REQUEST_PREDICATE})
SELECT db_name, request_id, table_schema, table_name, bytes, request_ts, polled_ts FROM complete r
WHERE NOT EXISTS (
    FROM complete e
    WHERE e.db_name = r.db_name AND e.polled_ts < r.polled_ts AND r.request_ts < e.request_ts - INTERVAL 1 HOUR
)
QUALIFY row_number() OVER (
    PARTITION BY db_name, request_id ORDER BY polled_ts, request_ts, table_schema, table_name, bytes NULLS LAST
) = 1
"""


def stream_sync_from_listings(
    spark: SparkSession, data_dir: str, instalments: int = INSTALMENTS
) -> DataFrame:
    """Sync as catalog listings arrive, and return the current snapshots with their control totals."""
    workspace = Workspace(spark, "continuous-sync")
    job = ContinuousSync(
        Store.inside(workspace),
        workspace.path("job"),
        DailyExports.read(spark, data_dir).rows,
        EXPORT_TIME,
    )
    _replay_tables(
        job, workspace, data_dir, ["source_objects"], instalments, order_by="seen_on"
    )
    return compute_control_totals(job.database()).select(
        *NAME_KEY, "version", "namespace", "last_seen_on", "row_count", "amount_sum"
    )


STREAM_SYNC_FROM_LISTINGS_SQL = f"""
WITH {DAILY_SYNC_CTES}
SELECT table_schema, table_name, version, namespace, last_seen_on, row_count, amount_sum
FROM manifests JOIN (SELECT table_schema, table_name, max(seen_on) AS last_seen_on FROM states GROUP BY ALL)
    USING (table_schema, table_name)
WHERE age = 0
"""


def stream_latest_notifications(
    spark: SparkSession, data_dir: str, instalments: int = INSTALMENTS
) -> DataFrame:
    """Update the change feed as delivery notifications arrive, handling late and duplicate messages."""
    workspace = Workspace(spark, "latest-deliveries")
    job = LatestDeliveries(spark, workspace.path("job"), PROVIDER, workspace.remove)
    _run_unordered_stream(job, workspace, data_dir, "notifications", instalments)
    return job.result()


STREAM_LATEST_NOTIFICATIONS_SQL = f"""
SELECT db_name, view_name, {eastern_to_utc_sql("ingestion_ts")} AS request_ts, notification_ts, delivery_version, resource_id
FROM notifications WHERE view_name IS NOT NULL AND ingestion_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY db_name, view_name ORDER BY {LATEST_DELIVERY_ORDER}) = 1
"""


def stream_live_snapshots(
    spark: SparkSession, data_dir: str, instalments: int = INSTALMENTS
) -> DataFrame:
    """Consume the object log as a change stream and maintain a table of snapshots that have not been dropped."""
    workspace = Workspace(spark, "live-snapshots")
    job = LiveSnapshots(spark, workspace.path("job"), workspace.remove)
    _run_unordered_stream(job, workspace, data_dir, "object_log", instalments)
    return job.result()


STREAM_LIVE_SNAPSHOTS_SQL = f"""
WITH {LOG_CTES}
SELECT {SNAPSHOT_KEY}, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS runs_listed,
    arg_max_null(target_bytes, run_id) AS target_bytes
FROM listed ANTI JOIN dropped USING ({SNAPSHOT_KEY}) GROUP BY ALL
"""


def stream_worker_timeouts(
    spark: SparkSession, data_dir: str, instalments: int = INSTALMENTS
) -> DataFrame:
    """Match worker slots against the run log and report whether each slot completed, failed or timed out."""
    workspace = Workspace(spark, "worker-watch")
    job = WorkerMonitor(spark, workspace.path("job"), workspace.remove)
    _replay_tables(
        job,
        workspace,
        data_dir,
        ["worker_slots", "run_log"],
        instalments,
        order_by="create_ts",
    )
    job.finish()
    return job.result()


STREAM_WORKER_TIMEOUTS_SQL = """
SELECT s.db_name, s.scheduler_session_id, s.partition_id, s.method, s.create_ts,
    coalesce(first(status ORDER BY l.create_ts, log_id), 'TIMEOUT') AS outcome,
    coalesce(min(l.create_ts), s.create_ts + INTERVAL 3 HOUR) AS closed_ts
FROM worker_slots s LEFT JOIN run_log l
    ON l.db_name = s.db_name AND l.scheduler_session_id = s.scheduler_session_id AND l.partition_id = s.partition_id
    AND l.method = s.method AND status IN ('END', 'FAILURE')
    AND l.create_ts > s.create_ts AND l.create_ts <= s.create_ts + INTERVAL 3 HOUR
GROUP BY 1, 2, 3, 4, 5
"""


def stream_delivery_windows(
    spark: SparkSession,
    data_dir: str,
    instalments: int = INSTALMENTS,
    sync_time: time = NIGHTLY_TIME,
) -> DataFrame:
    """Count the notifications, distinct views and late notifications in each daily sync window."""
    workspace = Workspace(spark, "delivery-windows")
    job = DeliveryWindows(spark, workspace.path("job"), sync_time, workspace.remove)
    _run_unordered_stream(job, workspace, data_dir, "notifications", instalments)
    return job.result()


STREAM_DELIVERY_WINDOWS_SQL = """
SELECT db_name, ingestion_ts::date + if(hour(ingestion_ts) < 4, INTERVAL 4 HOUR, INTERVAL 28 HOUR) AS sync_ts,
    count(*) AS message_count, count(DISTINCT view_name) AS view_count,
    count(*) FILTER (notification_ts >= sync_ts) AS late_count
FROM (SELECT DISTINCT * FROM notifications WHERE view_name IS NOT NULL AND ingestion_ts IS NOT NULL) GROUP BY 1, 2
"""


def stream_fingerprints(
    spark: SparkSession, data_dir: str, instalments: int = INSTALMENTS
) -> DataFrame:
    """Compute fingerprints incrementally as rows arrive, so change detection needs no second scan."""
    workspace = Workspace(spark, "rolling-fingerprints")
    job = RollingFingerprints(spark, workspace.path("job"), workspace.remove)
    _run_unordered_stream(job, workspace, data_dir, "source_rows", instalments)
    return job.result()


STREAM_FINGERPRINTS_SQL = f"""
WITH {CONTENT_CTES}
SELECT table_schema, table_name, seen_on, row_count, content IS DISTINCT FROM lag(content) OVER {OBJECT_DAY_WINDOW} AS changed
FROM contents
"""


def _run_unordered_stream(
    job: StreamJob, workspace: Workspace, data_dir: str, table: str, instalments: int
) -> None:
    stream = stream_table(job.spark, data_dir, table, instalments)
    if stream is None:
        _replay_tables(job, workspace, data_dir, [table], instalments)
    else:
        job.step(stream)
        job.catch_up(stream)


def _replay_tables(
    job: StreamJob,
    workspace: Workspace,
    data_dir: str,
    tables: list[str],
    instalments: int,
    order_by: str | None = None,
) -> None:
    replays = [
        TableReplay(
            read_table(job.spark, data_dir, name),
            workspace,
            name,
            instalments,
            order_by,
        )
        for name in tables
    ]
    for batch_index in range(instalments):
        for replay in replays:
            replay.deliver(batch_index)
        job.catch_up(*(replay.stream() for replay in replays))
