"""Retention and storage queries: compaction candidates, storage usage and replication volume."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from snapledger import schemas
from snapledger.functions.times import epoch_millis
from snapledger.operators import capacity, retention, runs
from snapledger.queries.defaults import LOG_WRITE_TS
from snapledger.queries.terms_sql import LOG_CTES, OBJECT_KEY, SNAPSHOT_KEY
from snapledger.settings import DEFAULT_SETTINGS
from snapledger.sources.records import read_table
from snapledger.storage.working_copy import append_to_copy


def retained_runs(
    spark: SparkSession, data_dir: str, keep_runs: int = DEFAULT_SETTINGS.keep_runs
) -> DataFrame:
    """Return each database's runs within the ``keep_runs`` retention window, with their age in runs."""
    return runs.get_retained_runs(read_table(spark, data_dir, "object_log"), keep_runs)


RETAINED_RUNS_SQL = (
    f"WITH {LOG_CTES} SELECT db_name, run_id, age::int AS age FROM runs WHERE age < 14"
)


def expired_snapshots(
    spark: SparkSession, data_dir: str, keep_runs: int = 7
) -> DataFrame:
    """Return the snapshots that a compaction would delete, with their sizes (dry run)."""
    return retention.find_expired_snapshots(
        read_table(spark, data_dir, "object_log"), keep_runs
    )


EXPIRED_SNAPSHOTS_SQL = f"""
WITH {LOG_CTES}
SELECT {SNAPSHOT_KEY}, max(run_id) AS last_run_id, count(*) AS runs_listed,
    arg_max_null(target_bytes, run_id) AS target_bytes
FROM listed JOIN runs USING (db_name, run_id) ANTI JOIN dropped USING ({SNAPSHOT_KEY})
GROUP BY ALL HAVING min(age) >= 7
"""


def compact_object_log(
    spark: SparkSession, data_dir: str, keep_runs: int = 5, now: datetime = LOG_WRITE_TS
) -> DataFrame:
    """Apply a retention policy to every database and append the resulting DROP records to a working copy of the log."""
    log_df = read_table(spark, data_dir, "object_log")
    run_id = epoch_millis(now)
    drop_records_df = append_to_copy(
        log_df,
        retention.build_drop_records(
            log_df, retention.find_expired_snapshots(log_df, keep_runs), run_id, now
        ),
        run_id,
    )
    return drop_records_df.select(
        *schemas.SNAPSHOT, *drop_records_df.drop(*schemas.SNAPSHOT).columns
    )


COMPACT_OBJECT_LOG_SQL = f"""
WITH {LOG_CTES}, kept AS (SELECT {SNAPSHOT_KEY} FROM listed JOIN runs USING (db_name, run_id) WHERE age < 5)
SELECT {SNAPSHOT_KEY}, 1730980800000 AS run_id, TIMESTAMPTZ '2024-11-07 12:00:00+00' AS request_ts,
    prev_schema_name, prev_table_version, source_fingerprint, source_commit_ts, source_bytes, source_row_count,
    target_fingerprint, target_commit_ts, target_bytes, target_row_count, 'DROP' AS action,
    TIMESTAMPTZ '2024-11-07 12:00:00+00' AS create_ts, NULL::boolean AS fingerprint_check
FROM created ANTI JOIN dropped USING ({SNAPSHOT_KEY}) ANTI JOIN kept USING ({SNAPSHOT_KEY})
QUALIFY row_number() OVER (PARTITION BY {SNAPSHOT_KEY} ORDER BY created.run_id DESC) = 1
"""


def empty_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dated schemas with no live snapshots that can be dropped, and count the orphan tables dropped with them."""
    existing_schemas_df = read_table(spark, data_dir, "store_schemas").select(
        "db_name", "schema_name"
    )
    empty_schemas_df = retention.find_empty_namespaces(
        read_table(spark, data_dir, "object_log"), existing_schemas_df
    )
    return retention.with_orphan_table_count(
        empty_schemas_df,
        read_table(spark, data_dir, "catalog_tables").filter("layer = 'store'"),
    )


EMPTY_NAMESPACES_SQL = f"""
WITH {LOG_CTES},
emptied AS (
    SELECT db_name, curr_schema_name AS schema_name FROM listed
    EXCEPT SELECT db_name, curr_schema_name FROM listed ANTI JOIN dropped USING ({SNAPSHOT_KEY})
)
SELECT db_name, schema_name,
    (SELECT count(*) FROM dropped d
     WHERE d.db_name = e.db_name AND curr_schema_name = schema_name) AS dropped_snapshots,
    (SELECT count(*) FROM catalog_tables c
     WHERE c.db_name = e.db_name AND layer = 'store' AND table_schema = schema_name) AS stray_tables
FROM emptied e SEMI JOIN store_schemas USING (db_name, schema_name)
"""


def retention_storage_tradeoff(
    spark: SparkSession, data_dir: str, max_keep_runs: int = DEFAULT_SETTINGS.keep_runs
) -> DataFrame:
    """Compute the storage each database would retain and free for every retention setting up to ``max_keep_runs``."""
    return retention.compute_retention_tradeoff(
        read_table(spark, data_dir, "object_log"), max_keep_runs
    )


RETENTION_STORAGE_TRADEOFF_SQL = f"""
WITH {LOG_CTES},
live AS (
    SELECT {SNAPSHOT_KEY}, min(age) AS age, coalesce(arg_max_null(target_bytes, run_id), 0) AS size
    FROM listed JOIN runs USING (db_name, run_id) ANTI JOIN dropped USING ({SNAPSHOT_KEY}) GROUP BY ALL
)
SELECT db_name, keep_runs,
    count(*) FILTER (age < keep_runs) AS kept_snapshots,
    coalesce(sum(size) FILTER (age < keep_runs), 0)::bigint AS kept_bytes,
    count(*) FILTER (age >= keep_runs) AS freed_snapshots,
    coalesce(sum(size) FILTER (age >= keep_runs), 0)::bigint AS freed_bytes
FROM (SELECT db_name, unnest(range(1, 15))::int AS keep_runs FROM runs WHERE age = 0) LEFT JOIN live USING (db_name)
GROUP BY ALL
"""


def storage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily snapshot count and storage usage in bytes."""
    return capacity.storage_timeline(read_table(spark, data_dir, "object_log"))


STORAGE_TIMELINE_SQL = f"""
WITH dated AS (SELECT *, timezone('UTC', create_ts)::date AS log_date FROM object_log),
additions AS (
    SELECT {SNAPSHOT_KEY}, coalesce(target_bytes, 0) AS size, log_date AS added FROM dated
    WHERE action IN ('CREATE', 'REFERENCE') QUALIFY row_number() OVER (PARTITION BY {SNAPSHOT_KEY} ORDER BY run_id) = 1
),
lives AS (
    SELECT * FROM additions
    LEFT JOIN (SELECT {SNAPSHOT_KEY}, min(log_date) AS removed FROM dated WHERE action = 'DROP' GROUP BY ALL)
        USING ({SNAPSHOT_KEY})
)
SELECT db_name, log_date,
    sum(if(added = log_date, size, 0))::bigint AS bytes_added,
    sum(if(removed = log_date, size, 0))::bigint AS bytes_removed,
    count(*) FILTER (added <= log_date) - count(*) FILTER (removed <= log_date) AS snapshots_held,
    sum(if(added <= log_date, size, 0) - if(removed <= log_date, size, 0))::bigint AS bytes_held
FROM (SELECT DISTINCT db_name, log_date FROM dated) LEFT JOIN lives USING (db_name) GROUP BY db_name, log_date
"""


def replication_delta(
    spark: SparkSession,
    data_dir: str,
    replicated_at: datetime = datetime(2024, 10, 31, tzinfo=UTC),
) -> DataFrame:
    """Return the minimal set of snapshots to copy or remove to bring a stale replica up to date."""
    return capacity.replication_delta(
        read_table(spark, data_dir, "object_log"), replicated_at
    )


REPLICATION_DELTA_SQL = f"""
WITH {LOG_CTES}, old AS (FROM object_log WHERE create_ts < TIMESTAMPTZ '2024-10-31 00:00:00+00'),
held AS (
    SELECT {SNAPSHOT_KEY} FROM old WHERE action IN ('CREATE', 'REFERENCE')
    EXCEPT SELECT {SNAPSHOT_KEY} FROM old WHERE action = 'DROP'
),
wanted AS (SELECT {SNAPSHOT_KEY} FROM listed EXCEPT SELECT {SNAPSHOT_KEY} FROM dropped),
delta AS (
    SELECT *, 'ship' AS operation FROM (FROM wanted EXCEPT FROM held)
    UNION ALL SELECT *, 'remove' FROM (FROM held EXCEPT FROM wanted)
)
SELECT {SNAPSHOT_KEY}, operation, max(target_bytes) AS bytes FROM delta JOIN object_log USING ({SNAPSHOT_KEY}) GROUP BY ALL
"""


def redundant_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find copies that duplicate previously stored content, wasting storage and replication bandwidth."""
    return capacity.redundant_copies(read_table(spark, data_dir, "object_log"))


REDUNDANT_COPIES_SQL = f"""
WITH {LOG_CTES}
SELECT {OBJECT_KEY}, n.run_id, n.curr_table_version, o.curr_table_version AS matched_version,
    if(n.target_fingerprint = o.target_fingerprint, 'by_fingerprint', 'by_metadata') AS evidence,
    if(o.curr_table_version = n.curr_table_version - 1, 'repeat', 'return') AS kind, n.target_bytes
FROM created n JOIN created o USING ({OBJECT_KEY})
WHERE o.curr_table_version < n.curr_table_version AND coalesce(
    n.target_fingerprint = o.target_fingerprint,
    n.source_commit_ts = o.source_commit_ts AND n.target_row_count = o.target_row_count
)
QUALIFY row_number() OVER (
    PARTITION BY {OBJECT_KEY}, n.run_id, n.curr_table_version ORDER BY o.curr_table_version DESC, o.run_id DESC
) = 1
"""


def approx_snapshot_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate snapshot size percentiles, per day and overall, for sync capacity planning."""
    return capacity.size_percentiles(read_table(spark, data_dir, "object_log"))
