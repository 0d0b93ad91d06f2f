"""Object log queries for snapshots, runs and lineage."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger import schemas
from snapledger.functions.sql import aliased_exprs
from snapledger.operators import history, lineage, runs
from snapledger.queries.terms_sql import (
    LOG_CTES,
    NO_HISTORY_TS,
    OBJECT_KEY,
    SNAPSHOT_KEY,
    SNAPSHOT_NAME_EXPR,
)
from snapledger.settings import DEFAULT_SETTINGS
from snapledger.sources.records import read_table


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's latest snapshot, with its location, fingerprint and size."""
    return history.latest_snapshots(read_table(spark, data_dir, "object_log"))


LATEST_SNAPSHOTS_SQL = f"""
WITH {LOG_CTES}
SELECT {OBJECT_KEY}, run_id, action, curr_schema_name, curr_table_version, {SNAPSHOT_NAME_EXPR} AS snapshot_name,
    target_fingerprint, target_bytes, target_row_count
FROM latest
"""


def object_history(
    spark: SparkSession, data_dir: str, prefix: str = "price_"
) -> DataFrame:
    """Return the full audit trail of objects whose name starts with ``prefix`` (case-insensitive)."""
    return history.object_history(
        read_table(spark, data_dir, "object_log"), prefix
    ).select(
        *schemas.OBJECT,
        "run_id",
        "curr_table_version",
        "action",
        "create_ts",
        "request_id",
        "request_ts",
        "curr_schema_name",
        "prev_schema_name",
        "prev_table_version",
        "source_row_count",
        "target_row_count",
        "target_fingerprint",
    )


OBJECT_HISTORY_SQL = f"""
SELECT {OBJECT_KEY}, run_id, curr_table_version, action, create_ts, request_id, request_ts, curr_schema_name,
    prev_schema_name, prev_table_version, source_row_count, target_row_count, target_fingerprint
FROM object_log WHERE starts_with(upper(table_name), 'PRICE_')
"""


def run_manifest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 10, 21, tzinfo=UTC),
) -> DataFrame:
    """Return each object's snapshot location in the latest run before ``as_of``, and whether it is still available."""
    log = read_table(spark, data_dir, "object_log")
    return runs.get_run_manifest(log, runs.get_latest_runs(log, before=as_of)).select(
        *schemas.OBJECT,
        "curr_table_version",
        "run_id",
        "curr_schema_name",
        "snapshot_name",
        "target_bytes",
        "available",
    )


RUN_MANIFEST_SQL = f"""
WITH {LOG_CTES},
chosen AS (
    SELECT db_name, max(run_id) AS run_id FROM listed
    WHERE create_ts < TIMESTAMPTZ '2024-10-21 00:00:00+00' GROUP BY ALL
)
SELECT {OBJECT_KEY}, curr_table_version, run_id, curr_schema_name, {SNAPSHOT_NAME_EXPR} AS snapshot_name, target_bytes,
    is_dropped IS NULL AS available
FROM listed JOIN chosen USING (db_name, run_id) LEFT JOIN dropped USING ({SNAPSHOT_KEY})
"""


def intact_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that can still be published, with their relative selector and commit time range."""
    return runs.get_intact_runs(read_table(spark, data_dir, "object_log"))


INTACT_RUNS_SQL = f"""
WITH {LOG_CTES},
floors AS (
    SELECT db_name, coalesce(max(target_commit_ts) FILTER (action = 'DROP'), {NO_HISTORY_TS}) AS floor_ts
    FROM object_log GROUP BY ALL
)
SELECT db_name, run_id, selector::int AS selector,
    min(target_commit_ts) FILTER (target_commit_ts > floor_ts) AS begin_ts,
    max(target_commit_ts) FILTER (target_commit_ts > floor_ts) AS end_ts
FROM intact JOIN listed USING (db_name, run_id) JOIN floors USING (db_name) GROUP BY ALL
"""


def resolve_run(
    spark: SparkSession,
    data_dir: str,
    relative_selectors: Sequence[int] = (0, -1, -7, -14),
) -> DataFrame:
    """Resolve ``relative_selectors`` and the oldest run ID for each database, flagging those that fail to resolve."""
    log = read_table(spark, data_dir, "object_log")
    oldest_runs = log.groupBy("db_name").agg(
        *aliased_exprs(
            oldest=f"min(run_id) FILTER (WHERE {history.IS_LISTED} AND run_id > 0)"
        )
    )
    selector_col = F.explode(F.array("oldest", *map(F.lit, relative_selectors))).alias(
        "selector"
    )
    return runs.resolve_run(
        log, oldest_runs.select("db_name", selector_col).filter("selector IS NOT NULL")
    )


RESOLVE_RUN_SQL = f"""
WITH {LOG_CTES},
asked AS (SELECT db_name, unnest([0, -1, -7, -14])::bigint AS selector FROM marks)
SELECT db_name, selector, run_id, if(run_id IS NULL, 'not_found', 'ok') AS status
FROM asked LEFT JOIN intact USING (db_name, selector)
UNION ALL
SELECT db_name, run_id, run_id, if(selector IS NULL, 'compacted', 'ok')
FROM (SELECT db_name, min(run_id) AS run_id FROM runs WHERE run_id > 0 GROUP BY ALL)
LEFT JOIN intact USING (db_name, run_id)
"""


def run_summary(
    spark: SparkSession, data_dir: str, keep: int = DEFAULT_SETTINGS.keep_runs
) -> DataFrame:
    """Summarize the objects and bytes each run copied or reused, and whether it is within the retention window."""
    return runs.run_summary(read_table(spark, data_dir, "object_log"), keep)


RUN_SUMMARY_SQL = f"""
WITH {LOG_CTES}
SELECT db_name, run_id,
    count(*) FILTER (action = 'CREATE') AS objects_copied, count(*) FILTER (action = 'REFERENCE') AS objects_referenced,
    coalesce(sum(target_bytes) FILTER (action = 'CREATE'), 0)::bigint AS bytes_copied,
    coalesce(sum(target_bytes) FILTER (action = 'REFERENCE'), 0)::bigint AS bytes_reused,
    count(DISTINCT table_schema) AS schemas_covered,
    min(target_commit_ts) FILTER (action = 'CREATE') AS first_commit_ts,
    max(target_commit_ts) FILTER (action = 'CREATE') AS last_commit_ts, age < 14 AS retained
FROM listed JOIN runs USING (db_name, run_id) GROUP BY ALL
"""


def diff_runs(spark: SparkSession, data_dir: str, back: int = 7) -> DataFrame:
    """Preview a rollback by listing objects that differ between the latest run and the one ``back`` runs earlier."""
    return runs.diff_runs(read_table(spark, data_dir, "object_log"), back)


DIFF_RUNS_SQL = f"""
WITH {LOG_CTES},
ends AS (SELECT db_name, min(run_id) AS old_run_id, max(run_id) AS new_run_id FROM runs WHERE age <= 7 GROUP BY ALL),
entries AS (
    SELECT * FROM listed JOIN ends USING (db_name)
    QUALIFY row_number() OVER (PARTITION BY {OBJECT_KEY}, run_id ORDER BY curr_table_version DESC) = 1
),
pairs AS (
    SELECT {OBJECT_KEY}, o.curr_table_version AS old_version, n.curr_table_version AS new_version,
        coalesce(n.target_row_count, 0) - coalesce(o.target_row_count, 0) AS row_change
    FROM (FROM entries WHERE run_id = old_run_id) o
    FULL JOIN (FROM entries WHERE run_id = new_run_id) n USING ({OBJECT_KEY})
)
SELECT {OBJECT_KEY}, old_run_id, new_run_id,
    CASE WHEN old_version IS NULL THEN 'added' WHEN new_version IS NULL THEN 'removed' ELSE 'changed' END AS difference,
    old_version, new_version, row_change
FROM pairs JOIN ends USING (db_name) WHERE old_version IS DISTINCT FROM new_version
"""


def snapshot_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history table with each version's validity interval and drop timestamp."""
    return history.validity_intervals(read_table(spark, data_dir, "object_log"))


SNAPSHOT_VALIDITY_INTERVALS_SQL = f"""
WITH {LOG_CTES},
versions AS (
    SELECT {OBJECT_KEY}, curr_table_version, arg_min(curr_schema_name, run_id) AS curr_schema_name,
        min(create_ts) AS valid_from, count(*) AS runs_listed
    FROM listed GROUP BY ALL
),
deletions AS (
    SELECT {OBJECT_KEY}, curr_table_version, min(create_ts) AS dropped_ts FROM object_log WHERE action = 'DROP' GROUP BY ALL
)
SELECT {OBJECT_KEY}, curr_table_version, curr_schema_name, valid_from,
    lead(valid_from) OVER (PARTITION BY {OBJECT_KEY} ORDER BY curr_table_version) AS valid_to,
    valid_to IS NULL AS is_current, runs_listed, dropped_ts
FROM versions LEFT JOIN deletions USING ({OBJECT_KEY}, curr_table_version)
"""


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each snapshot's lineage back to its root, or to its earliest reachable ancestor if the chain is broken."""
    return lineage.snapshot_lineage(read_table(spark, data_dir, "object_log"))


SNAPSHOT_LINEAGE_SQL = f"""
WITH RECURSIVE snapshots AS (
    SELECT * FROM object_log QUALIFY row_number() OVER (PARTITION BY {SNAPSHOT_KEY} ORDER BY run_id) = 1
),
walk AS (
    SELECT {SNAPSHOT_KEY}, curr_schema_name AS root_schema_name, curr_table_version AS root_version, 0 AS depth,
        prev_schema_name, prev_table_version
    FROM snapshots
    UNION ALL
    SELECT {OBJECT_KEY}, w.curr_schema_name, w.curr_table_version, p.curr_schema_name, p.curr_table_version, depth + 1,
        p.prev_schema_name, p.prev_table_version
    FROM walk w JOIN snapshots p USING ({OBJECT_KEY})
    WHERE p.curr_schema_name = w.prev_schema_name AND p.curr_table_version = w.prev_table_version
        AND p.curr_table_version < w.root_version
)
SELECT {SNAPSHOT_KEY}, root_schema_name, root_version, depth, prev_table_version IS NULL AS complete
FROM walk QUALIFY depth = max(depth) OVER (PARTITION BY {SNAPSHOT_KEY})
"""
