"""Queries that plan refreshes and check the health of published runs across multiple databases."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import publishing
from snapledger.queries.terms_sql import (
    LOG_CTES,
    OBJECT_KEY,
    SNAPSHOT_KEY,
    SNAPSHOT_NAME_EXPR,
)
from snapledger.session import freeze
from snapledger.sources.records import read_layer, read_table
from snapledger.storage.files import Workspace


def refresh_view_map(
    spark: SparkSession, data_dir: str, listing_path: str | None = None
) -> DataFrame:
    """Merge each database's latest intact run into its published layer; return views to create, replace, remove or keep.

    The resulting listing is written to ``listing_path``, which defaults to a path in a new workspace.
    """
    views_df = freeze(
        publishing.get_latest_intact_views(read_table(spark, data_dir, "object_log"))
    )
    published_df = read_table(spark, data_dir, "catalog_tables").filter(
        "layer = 'published'"
    )
    changes_df = freeze(publishing.plan_view_changes(views_df, published_df))
    listing_df = changes_df.filter("operation <> 'remove'").drop("operation")
    listing_df.write.parquet(
        listing_path or Workspace(spark, "view-map").path("published")
    )
    return changes_df


REFRESH_VIEW_MAP_SQL = f"""
WITH {LOG_CTES},
manifest AS (
    SELECT {OBJECT_KEY}, run_id, curr_schema_name AS namespace, {SNAPSHOT_NAME_EXPR} AS snapshot_name, target_bytes AS bytes
    FROM listed JOIN intact USING (db_name, run_id) WHERE selector = 0
    QUALIFY row_number() OVER (PARTITION BY {OBJECT_KEY} ORDER BY curr_table_version DESC) = 1
)
SELECT {OBJECT_KEY},
    CASE WHEN layer IS NULL THEN 'create' WHEN run_id IS NOT NULL THEN 'replace'
         WHEN (db_name, table_schema) IN (SELECT db_name, table_schema FROM manifest) THEN 'remove'
         ELSE 'keep' END AS operation,
    run_id, namespace, snapshot_name, bytes
FROM manifest FULL JOIN (SELECT {OBJECT_KEY}, layer FROM catalog_tables WHERE layer = 'published') USING ({OBJECT_KEY})
"""


def plan_share_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the privileges to grant and revoke so that consumers can read exactly the published views."""
    return publishing.plan_grant_changes(
        read_layer(spark, data_dir, "published"),
        read_table(spark, data_dir, "share_grants"),
    )


PLAN_SHARE_GRANTS_SQL = """
WITH views AS (FROM catalog_tables WHERE layer = 'published' AND table_schema <> 'INFORMATION_SCHEMA'),
needed AS (
    SELECT db_name, 'SELECT' AS privilege, table_schema, table_name FROM views
    UNION SELECT db_name, 'USAGE', table_schema, NULL FROM views
),
given AS (SELECT db_name, privilege, table_schema, table_name FROM share_grants WHERE privilege IN ('SELECT', 'USAGE'))
SELECT *, 'grant' AS operation FROM (FROM needed EXCEPT FROM given)
UNION ALL SELECT *, 'revoke' FROM (FROM given EXCEPT FROM needed)
"""


def published_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each database's published run lags behind and how many of its views reference deleted snapshots."""
    return publishing.check_published_run_health(
        read_table(spark, data_dir, "run_log"),
        read_table(spark, data_dir, "object_log"),
    )


PUBLISHED_RUN_HEALTH_SQL = rf"""
WITH {LOG_CTES},
published AS (
    SELECT db_name, create_ts AS published_ts,
        try_cast(regexp_extract(message, 'USING RUN_ID: (\d{{1,18}})(\D|$)', 1) AS bigint) AS published_run_id
    FROM run_log WHERE method = 'REFRESH' AND status = 'END' AND published_run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY db_name ORDER BY create_ts DESC, log_id DESC) = 1
),
views AS (FROM listed LEFT JOIN dropped USING ({SNAPSHOT_KEY}))
SELECT *,
    (SELECT count(*) FROM runs r WHERE r.db_name = p.db_name AND run_id > published_run_id) AS runs_behind,
    (SELECT count(*) FROM views v WHERE v.db_name = p.db_name AND run_id = published_run_id) AS view_count,
    (SELECT count(is_dropped) FROM views v WHERE v.db_name = p.db_name AND run_id = published_run_id) AS dangling_views
FROM published p
"""
