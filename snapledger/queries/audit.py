"""Consistency checks across sources, logs, stores and published layers."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import audit
from snapledger.queries.terms_sql import (
    LOG_CTES,
    OBJECT_KEY,
    SNAPSHOT_KEY,
    SNAPSHOT_NAME_EXPR,
    SOURCES_CTE,
)
from snapledger.sources.records import read_layer, read_table


def verify_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged source and target row counts and fingerprints to detect source changes during a copy."""
    return audit.verify_copies(read_table(spark, data_dir, "object_log"))


VERIFY_COPIES_SQL = f"""
SELECT {OBJECT_KEY}, run_id, curr_table_version, target_row_count - source_row_count AS row_difference,
    CASE WHEN row_difference <> 0 THEN 'row_count_mismatch'
         WHEN source_fingerprint = target_fingerprint THEN 'ok'
         WHEN source_fingerprint <> target_fingerprint THEN 'content_mismatch' ELSE 'unchecked' END AS status,
    curr_table_version < max(curr_table_version) OVER (PARTITION BY {OBJECT_KEY}) AS superseded
FROM object_log QUALIFY action = 'CREATE'
"""


def trace_missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why an object is not visible to consumers: not shared, not copied, not published or not granted."""
    return audit.trace_objects(
        read_table(spark, data_dir, "catalog_tables"),
        read_table(spark, data_dir, "share_grants"),
    )


TRACE_MISSING_OBJECTS_SQL = r"""
WITH sightings AS (
    SELECT db_name, table_schema, table_name, layer FROM catalog_tables WHERE layer IN ('source', 'published')
    UNION ALL
    SELECT db_name, table_schema[:-12], regexp_extract(table_name, '(?s)^(.*)_\d+$', 1), layer FROM catalog_tables
    WHERE layer = 'store' AND regexp_matches(table_schema, '_\d{4}_\d\d_\d\d$')
        AND regexp_matches(table_name, '_\d{6,}$')
    UNION ALL
    SELECT db_name, table_schema, table_name, 'grant' FROM share_grants
    WHERE privilege = 'SELECT' AND table_name IS NOT NULL
)
SELECT db_name, table_schema, upper(table_name) AS upper_name,
    'source' IN list(layer) AS in_source, 'store' IN list(layer) AS in_store,
    'published' IN list(layer) AS in_published, 'grant' IN list(layer) AS granted,
    CASE WHEN NOT in_source THEN 'source' WHEN NOT in_store THEN 'snapshot' WHEN NOT in_published THEN 'view'
         WHEN NOT granted THEN 'grant' ELSE 'none' END AS first_missing
FROM sightings WHERE table_schema <> 'INFORMATION_SCHEMA' GROUP BY 1, 2, 3
"""


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each store with its object log to find orphaned, missing, undeleted or altered snapshots."""
    return audit.reconcile_store(
        read_layer(spark, data_dir, "store"), read_table(spark, data_dir, "object_log")
    )


RECONCILE_STORE_SQL = f"""
WITH logged AS (
    SELECT db_name, curr_schema_name AS namespace, {SNAPSHOT_NAME_EXPR} AS stored_name, bool_or(action = 'DROP') AS gone,
        bool_or(action IN ('CREATE', 'REFERENCE')) AND NOT gone AS live, max(target_row_count) AS logged_rows
    FROM object_log GROUP BY 1, 2, 3
),
found AS (
    SELECT db_name, table_schema AS namespace, table_name AS stored_name, layer, row_count, bytes
    FROM catalog_tables WHERE layer = 'store' AND table_schema <> 'INFORMATION_SCHEMA'
)
SELECT db_name, namespace, stored_name,
    CASE WHEN live AND layer IS NULL THEN 'missing' WHEN live AND logged_rows <> row_count THEN 'altered'
         WHEN live THEN 'ok' WHEN gone THEN 'undeleted' ELSE 'orphan' END AS status,
    logged_rows, row_count AS stored_rows, bytes AS stored_bytes
FROM logged FULL JOIN found USING (db_name, namespace, stored_name) WHERE live OR layer IS NOT NULL
"""


def audit_log_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each database's object log against the invariants that rollback and compaction depend on."""
    return audit.check_log_invariants(read_table(spark, data_dir, "object_log"))


AUDIT_LOG_INVARIANTS_SQL = f"""
WITH {LOG_CTES},
faults AS (
    SELECT db_name, 'without_create' AS fault FROM (
        SELECT {SNAPSHOT_KEY} FROM object_log WHERE action IN ('REFERENCE', 'DROP') EXCEPT SELECT {SNAPSHOT_KEY} FROM created
    )
    UNION ALL
    SELECT db_name, 'created_twice' FROM created GROUP BY {SNAPSHOT_KEY} HAVING count(*) > 1
    UNION ALL
    SELECT db_name, 'listed_after_drop' FROM object_log
    QUALIFY action IN ('CREATE', 'REFERENCE')
        AND run_id > min(run_id) FILTER (action = 'DROP') OVER (PARTITION BY {SNAPSHOT_KEY})
    UNION ALL
    SELECT db_name, 'version_gaps' FROM object_log GROUP BY {OBJECT_KEY}
    HAVING list_sort(list(DISTINCT curr_table_version::bigint)) <> range(1, count(DISTINCT curr_table_version) + 1)
    UNION ALL
    SELECT db_name, 'manifest_faults'
    FROM (SELECT {OBJECT_KEY}, min(run_id) AS first_run_id FROM listed GROUP BY ALL)
    JOIN runs USING (db_name) LEFT JOIN listed USING ({OBJECT_KEY}, run_id)
    WHERE run_id >= first_run_id GROUP BY {OBJECT_KEY}, run_id HAVING count(action) <> 1
)
SELECT db_name, count(*) FILTER (fault = 'without_create') AS without_create,
    count(*) FILTER (fault = 'created_twice') AS created_twice,
    count(*) FILTER (fault = 'listed_after_drop') AS listed_after_drop,
    count(*) FILTER (fault = 'version_gaps') AS version_gaps,
    count(*) FILTER (fault = 'manifest_faults') AS manifest_faults, count(fault) = 0 AS healthy
FROM marks LEFT JOIN faults USING (db_name) GROUP BY db_name
"""


def object_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each object's snapshot freshness: current, stale, never synced, deleted at source or unknown."""
    return audit.object_freshness(
        read_layer(spark, data_dir, "source"), read_table(spark, data_dir, "object_log")
    )


OBJECT_FRESHNESS_SQL = f"""
WITH {SOURCES_CTE}, {LOG_CTES}
SELECT {OBJECT_KEY}, curr_table_version, last_altered, source_commit_ts,
    CASE WHEN run_id IS NULL THEN 'never_synced' WHEN layer IS NULL THEN 'deleted_at_source'
         WHEN table_type = 'VIEW' THEN 'unknown' WHEN last_altered > source_commit_ts THEN 'stale'
         WHEN last_altered <= source_commit_ts THEN 'current' ELSE 'unknown' END AS status,
    if(status = 'stale', (epoch_us(last_altered) - epoch_us(source_commit_ts)) // 1000000, NULL) AS lag_seconds
FROM sources FULL JOIN latest USING ({OBJECT_KEY})
"""
