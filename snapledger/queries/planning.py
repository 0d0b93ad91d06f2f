"""Queries that plan, record and shard syncs across multiple databases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapledger import schemas
from snapledger.functions.times import epoch_millis
from snapledger.operators import changes, feeds, history, runs, sharding
from snapledger.queries.defaults import LOG_WRITE_TS, PROVIDER, SYNC_START_TS
from snapledger.queries.terms_sql import (
    COMPLETE_REQUEST_PREDICATE,
    LOG_CTES,
    NO_HISTORY_TS,
    OBJECT_KEY,
    SOURCES_CTE,
    eastern_to_utc_sql,
)
from snapledger.session import freeze
from snapledger.sources.records import read_layer, read_table
from snapledger.storage.working_copy import append_to_copy


def full_scan_requests(
    spark: SparkSession, data_dir: str, now: datetime = SYNC_START_TS
) -> DataFrame:
    """Build a full-sync request for every source object, with fingerprinting enabled."""
    requests_df = changes.full_scan_requests(read_layer(spark, data_dir, "source"), now)
    return requests_df.select(
        *schemas.OBJECT,
        "table_type",
        "check_fingerprint",
        "bytes",
        "request_id",
        "request_ts",
    )


FULL_SCAN_REQUESTS_SQL = f"""
WITH {SOURCES_CTE}
SELECT {OBJECT_KEY}, table_type, true AS check_fingerprint, bytes, TIMESTAMPTZ '2024-11-07 09:00:00+00' AS request_ts
FROM sources
"""


def plan_full_sync(
    spark: SparkSession, data_dir: str, now: datetime = SYNC_START_TS
) -> DataFrame:
    """Plan a full sync: one task per source object, with its current and next snapshot location."""
    requests_df = changes.full_scan_requests(read_layer(spark, data_dir, "source"), now)
    latest_df = history.latest_snapshots(read_table(spark, data_dir, "object_log"))
    return changes.assign_next_versions(requests_df, latest_df).select(
        *schemas.OBJECT,
        "table_type",
        "check_fingerprint",
        "curr_schema_name",
        "curr_table_version",
        "next_schema_name",
        "next_table_version",
        "row_count",
        "last_altered",
        "bytes",
        "request_id",
    )


PLAN_FULL_SYNC_SQL = f"""
WITH {SOURCES_CTE}, {LOG_CTES}
SELECT {OBJECT_KEY}, table_type, true AS check_fingerprint, curr_schema_name, curr_table_version,
    table_schema || '_2024_11_07' AS next_schema_name, coalesce(curr_table_version + 1, 1) AS next_table_version,
    row_count, last_altered, coalesce(bytes, target_bytes) AS bytes
FROM sources LEFT JOIN latest USING ({OBJECT_KEY})
"""


def plan_feed_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan an incremental sync from raw change feeds, with at most one copy task per object."""
    log_df = read_table(spark, data_dir, "object_log")
    requests_df = feeds.pending_requests(
        read_table(spark, data_dir, "change_feed"), log_df
    )
    matched_df = changes.match_inventory(
        requests_df, read_layer(spark, data_dir, "source")
    )
    return changes.assign_next_versions(
        matched_df, history.latest_snapshots(log_df)
    ).select(
        *schemas.OBJECT,
        "request_id",
        "request_ts",
        "next_schema_name",
        "next_table_version",
        "bytes",
    )


PLAN_FEED_SYNC_SQL = f"""
WITH {SOURCES_CTE}, {LOG_CTES},
newest AS (
    SELECT * FROM change_feed WHERE {COMPLETE_REQUEST_PREDICATE}
    QUALIFY row_number() OVER (
        PARTITION BY {OBJECT_KEY} ORDER BY request_ts DESC, request_id DESC, bytes DESC NULLS LAST
    ) = 1
),
pending AS (
    SELECT newest.* FROM newest LEFT JOIN marks USING (db_name)
    ANTI JOIN object_log USING (db_name, request_id) SEMI JOIN sources USING ({OBJECT_KEY})
    WHERE request_ts > coalesce(mark, {NO_HISTORY_TS})
)
SELECT {OBJECT_KEY}, p.request_id, p.request_ts,
    table_schema || strftime(timezone('UTC', p.request_ts), '_%Y_%m_%d') AS next_schema_name,
    coalesce(curr_table_version + 1, 1) AS next_table_version, coalesce(bytes, target_bytes) AS bytes
FROM pending p LEFT JOIN latest USING ({OBJECT_KEY})
"""


def plan_notification_sync(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 10, 2)
) -> DataFrame:
    """Plan copy tasks from provider notifications for delivered views that have not been copied yet."""
    log_df = read_table(spark, data_dir, "object_log")
    feed_df = feeds.latest_notifications(
        read_table(spark, data_dir, "notifications"), PROVIDER, since
    )
    matched_df = changes.match_inventory(
        feeds.uncopied_deliveries(feed_df, log_df),
        read_layer(spark, data_dir, "source"),
    )
    return changes.assign_next_versions(
        matched_df, history.latest_snapshots(log_df)
    ).select(
        "db_name", "table_name", "request_ts", "next_schema_name", "next_table_version"
    )


PLAN_NOTIFICATION_SYNC_SQL = f"""
WITH {SOURCES_CTE}, {LOG_CTES},
delivered AS (
    SELECT db_name, 'DELIVERY' AS table_schema, view_name AS table_name, {eastern_to_utc_sql("max(ingestion_ts)")} AS ts
    FROM notifications WHERE view_name IS NOT NULL AND ingestion_ts >= TIMESTAMP '2024-10-02' GROUP BY 1, 3
)
SELECT db_name, table_name, ts AS request_ts, strftime(timezone('UTC', ts), 'DELIVERY_%Y_%m_%d') AS next_schema_name,
    coalesce(curr_table_version + 1, 1) AS next_table_version
FROM delivered d SEMI JOIN sources USING ({OBJECT_KEY}) LEFT JOIN marks USING (db_name) LEFT JOIN latest USING ({OBJECT_KEY})
WHERE ts > coalesce(mark, {NO_HISTORY_TS}) AND NOT EXISTS (
    SELECT 1 FROM created c
    WHERE (c.db_name, c.table_schema, c.table_name) = (d.db_name, d.table_schema, d.table_name) AND c.request_ts >= ts
)
"""


def changed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scanned objects that need copying, with the reason and whether the interrupted sync already copied them."""
    scans_df = read_table(spark, data_dir, "scan_results")
    latest_df = history.latest_snapshots(read_table(spark, data_dir, "object_log"))
    tasks_df = changes.rebuild_tasks_from_scans(scans_df, latest_df, SYNC_START_TS)
    finished_df = changes.get_measurements(scans_df, "target").selectExpr(
        *schemas.OBJECT, "true AS finished"
    )
    return (
        changes.filter_changed_objects(tasks_df)
        .join(finished_df, list(schemas.OBJECT), "left")
        .selectExpr(
            *schemas.OBJECT,
            "reason",
            "next_table_version",
            "finished IS NOT NULL AS copy_finished",
        )
    )


CHANGED_OBJECTS_SQL = f"""
WITH {LOG_CTES}, scans AS (SELECT DISTINCT * FROM scan_results)
SELECT {OBJECT_KEY},
    CASE WHEN run_id IS NULL THEN 'new'
         WHEN s.fingerprint IS NULL OR target_fingerprint IS NULL THEN 'unchecked' ELSE 'changed' END AS reason,
    coalesce(curr_table_version + 1, 1) AS next_table_version, t.side IS NOT NULL AS copy_finished
FROM (FROM scans WHERE side = 'source') s
LEFT JOIN latest USING ({OBJECT_KEY}) LEFT JOIN (FROM scans WHERE side = 'target') t USING ({OBJECT_KEY})
WHERE (s.fingerprint = target_fingerprint) IS NOT TRUE
"""


def record_sync_run(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = SYNC_START_TS,
    now: datetime = LOG_WRITE_TS,
) -> DataFrame:
    """Build full manifests from a sync's completed copies and append them to a working copy of the log."""
    log_df = read_table(spark, data_dir, "object_log")
    scans_df = read_table(spark, data_dir, "scan_results")
    latest_df = freeze(
        history.latest_rows(log_df, *log_df.columns).select(*log_df.columns)
    )
    tasks_df = changes.rebuild_tasks_from_scans(scans_df, latest_df, started_at)
    created_df = changes.build_create_records(
        tasks_df, changes.get_measurements(scans_df, "target")
    )
    run_id = epoch_millis(now)
    manifests_df = changes.build_run_manifest(
        changes.logs_with_copies(latest_df, created_df), created_df, run_id, now
    )
    appended_df = append_to_copy(log_df, manifests_df, run_id)
    leading_cols = (*schemas.OBJECT, "run_id", "action")
    return appended_df.select(
        *leading_cols,
        *appended_df.drop(
            *leading_cols, "request_id", "create_ts", "fingerprint_check"
        ).columns,
    )


RECORD_SYNC_RUN_SQL = f"""
WITH {LOG_CTES}, scans AS (SELECT DISTINCT * FROM scan_results),
copied AS (
    SELECT {OBJECT_KEY}, 1730980800000 AS run_id, 'CREATE' AS action, TIMESTAMPTZ '2024-11-07 09:00:00+00' AS request_ts,
        l.curr_schema_name AS prev_schema_name, l.curr_table_version AS prev_table_version,
        table_schema || '_2024_11_07' AS curr_schema_name, coalesce(l.curr_table_version + 1, 1) AS curr_table_version,
        s.fingerprint AS source_fingerprint, s.last_commit_ts AS source_commit_ts,
        coalesce(s.bytes, l.target_bytes) AS source_bytes, s.row_count AS source_row_count,
        t.fingerprint AS target_fingerprint, t.last_commit_ts AS target_commit_ts,
        t.bytes AS target_bytes, t.row_count AS target_row_count
    FROM scans s JOIN scans t USING ({OBJECT_KEY}) LEFT JOIN latest l USING ({OBJECT_KEY})
    WHERE s.side = 'source' AND t.side = 'target'
)
FROM copied
UNION ALL BY NAME
SELECT * EXCLUDE (request_id, create_ts, fingerprint_check) REPLACE (1730980800000 AS run_id, 'REFERENCE' AS action)
FROM latest SEMI JOIN copied some_copy USING (db_name) ANTI JOIN copied USING ({OBJECT_KEY})
"""


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    cost_model: sharding.CostModel = sharding.COPY_COST,
) -> DataFrame:
    """Split the source objects of all databases into shards of similar copy cost."""
    objects_df = read_layer(spark, data_dir, "source").select(*schemas.OBJECT, "bytes")
    return sharding.balanced_shards(
        objects_df, "bytes", schemas.OBJECT, cost_model
    ).drop("bytes")


BALANCED_SHARDS_SQL = f"""
WITH {SOURCES_CTE},
costed AS (SELECT *, greatest(bytes, 0) AS size_bytes, 1000000000 + 8 * size_bytes::hugeint AS cost FROM sources)
SELECT {OBJECT_KEY}, size_bytes,
    (least((count(*) OVER () + 15) // 16, 32) * sum(cost) OVER (ORDER BY size_bytes, {OBJECT_KEY})
        // (sum(cost) OVER () + 1000000000) + 1)::int AS shard
FROM costed
"""


def shard_load(
    spark: SparkSession,
    data_dir: str,
    cost_model: sharding.CostModel = sharding.PUBLISH_COST,
) -> DataFrame:
    """Shard each database's next refresh by cost and report the load per shard."""
    log_df = read_table(spark, data_dir, "object_log")
    views_df = freeze(
        runs.get_manifest_rows(log_df, runs.get_latest_runs(log_df)).select(
            *schemas.OBJECT, "target_bytes"
        )
    )
    sharded_df = sharding.balanced_shards(
        views_df, "target_bytes", schemas.NAME_KEY, cost_model, schemas.DATABASE_KEY
    )
    return sharding.shard_load(sharded_df, schemas.DATABASE_KEY)


SHARD_LOAD_SQL = f"""
WITH {LOG_CTES},
costed AS (
    SELECT db_name, greatest(target_bytes, 0) AS size, 1000000000 + size::hugeint AS cost
    FROM listed JOIN runs USING (db_name, run_id) WHERE age = 0
),
sharded AS (
    SELECT *, (least((count(*) OVER db + 31) // 32, 32) * sum(cost) OVER (db ORDER BY size ROWS UNBOUNDED PRECEDING)
        // (sum(cost) OVER db + 1000000000) + 1)::int AS shard
    FROM costed WINDOW db AS (PARTITION BY db_name)
)
SELECT db_name, shard, count(*) AS object_count, sum(size)::bigint AS total_bytes, max(size) AS largest_bytes,
    (count(*) OVER (PARTITION BY db_name))::int AS shards_used
FROM sharded GROUP BY db_name, shard
"""


def fixed_batches(
    spark: SparkSession, data_dir: str, batch_size: int = sharding.BATCH_ROWS
) -> DataFrame:
    """Assign each database's source objects to consecutive fixed-size batches, ordered by name."""
    objects_df = read_layer(spark, data_dir, "source").select(*schemas.OBJECT)
    return sharding.fixed_batches(
        objects_df, schemas.DATABASE_KEY, schemas.NAME_KEY, batch_size
    )


FIXED_BATCHES_SQL = f"""
WITH {SOURCES_CTE}
SELECT {OBJECT_KEY}, place // 16 AS batch, (place % 16)::int AS batch_position
FROM (SELECT *, row_number() OVER (PARTITION BY db_name ORDER BY table_schema, table_name) - 1 AS place FROM sources)
"""
