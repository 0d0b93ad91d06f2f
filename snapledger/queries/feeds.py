"""Queries that build change feeds and track the status of their requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapledger import schemas
from snapledger.functions.sql import aliased_exprs
from snapledger.operators import feeds
from snapledger.queries.defaults import DELTA_FEED_START, PROVIDER, SYNC_START_TS
from snapledger.queries.terms_sql import (
    COMPLETE_REQUEST_PREDICATE,
    LOG_CTES,
    LATEST_DELIVERY_ORDER,
    NO_HISTORY_TS,
    OBJECT_KEY,
    SOURCES_CTE,
    eastern_to_utc_sql,
)
from snapledger.sources.records import read_layer, read_table


def latest_notifications(
    spark: SparkSession, data_dir: str, since: datetime = DELTA_FEED_START
) -> DataFrame:
    """Build the delta change feed from each view's latest delivery at or after ``since``."""
    return feeds.latest_notifications(
        read_table(spark, data_dir, "notifications"), PROVIDER, since
    )


LATEST_NOTIFICATIONS_SQL = f"""
SELECT db_name, view_name AS table_name, 'DELIVERY' AS table_schema, NULL::bigint AS bytes,
    {eastern_to_utc_sql("ingestion_ts")} AS request_ts, notification_ts, delivery_version, resource_id
FROM notifications WHERE view_name IS NOT NULL AND ingestion_ts >= TIMESTAMP '2024-11-02'
QUALIFY row_number() OVER (PARTITION BY db_name, view_name ORDER BY {LATEST_DELIVERY_ORDER}) = 1
"""


def bootstrap_feed(
    spark: SparkSession, data_dir: str, before: datetime = DELTA_FEED_START
) -> DataFrame:
    """Build the initial-load change feed from the latest delivery before the cutoff for each view in the source."""
    notifications = read_table(spark, data_dir, "notifications")
    return feeds.bootstrap_feed(
        notifications, read_layer(spark, data_dir, "source"), PROVIDER, before
    )


BOOTSTRAP_FEED_SQL = f"""
WITH {SOURCES_CTE}
SELECT db_name, view_name AS table_name, 'DELIVERY' AS table_schema, NULL::bigint AS bytes,
    {eastern_to_utc_sql("ingestion_ts")} AS request_ts, notification_ts, delivery_version, resource_id
FROM notifications
SEMI JOIN (SELECT db_name, table_name AS view_name FROM sources WHERE table_schema = 'DELIVERY')
    USING (db_name, view_name)
WHERE ingestion_ts < TIMESTAMP '2024-11-02'
QUALIFY row_number() OVER (PARTITION BY db_name, view_name ORDER BY {LATEST_DELIVERY_ORDER}) = 1
"""


def catalog_change_feed(
    spark: SparkSession, data_dir: str, now: datetime = SYNC_START_TS
) -> DataFrame:
    """Build a change feed from catalog timestamps alone and flag the requests that would trigger a copy."""
    feed = feeds.catalog_change_feed(read_layer(spark, data_dir, "source"), now)
    return feeds.mark_new_requests(feed, read_table(spark, data_dir, "object_log"))


CATALOG_CHANGE_FEED_SQL = f"""
WITH {SOURCES_CTE}
SELECT {OBJECT_KEY}, bytes, TIMESTAMPTZ '2024-11-07 09:00:00+00' AS request_ts, NOT EXISTS (
    SELECT 1 FROM object_log l
    WHERE l.db_name = s.db_name AND l.table_schema = s.table_schema AND l.table_name = s.table_name
        AND l.source_commit_ts IS NOT DISTINCT FROM s.last_altered
) AS is_new
FROM sources s
"""


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct feed request as pending, already logged, invalid or behind the high-water mark."""
    feed = read_table(spark, data_dir, "change_feed")
    requests = feed.groupBy(*schemas.OBJECT, "request_id", "request_ts").agg(
        *aliased_exprs(times_seen="count(*)")
    )
    return feeds.classify_requests(requests, read_table(spark, data_dir, "object_log"))


PENDING_REQUESTS_SQL = f"""
WITH {LOG_CTES},
requests AS (SELECT {OBJECT_KEY}, request_id, request_ts, count(*) AS times_seen FROM change_feed GROUP BY ALL)
SELECT r.*, coalesce(mark, {NO_HISTORY_TS}) AS high_water_mark,
    CASE WHEN NOT ({COMPLETE_REQUEST_PREDICATE}) THEN 'invalid'
         WHEN EXISTS (FROM object_log l WHERE l.db_name = r.db_name AND l.request_id = r.request_id) THEN 'logged'
         WHEN request_ts <= high_water_mark THEN 'behind_mark' ELSE 'pending' END AS status
FROM requests r LEFT JOIN marks USING (db_name)
"""


def request_fulfilment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from each change request to its snapshot and flag requests that are still open."""
    return feeds.fulfilment_lag(
        read_table(spark, data_dir, "change_feed"),
        read_table(spark, data_dir, "object_log"),
    )


REQUEST_FULFILMENT_LAG_SQL = f"""
WITH {LOG_CTES},
requests AS (
    SELECT {OBJECT_KEY}, request_id, min(request_ts) AS request_ts FROM change_feed WHERE {COMPLETE_REQUEST_PREDICATE} GROUP BY ALL
)
SELECT r.*, c.curr_table_version AS copied_version, c.target_commit_ts AS copied_ts,
    (epoch_us(c.target_commit_ts) - epoch_us(r.request_ts)) // 1000000 AS lag_seconds,
    CASE WHEN c.run_id IS NULL THEN 'open' WHEN c.request_id = r.request_id THEN 'served' ELSE 'covered' END AS outcome
FROM requests r LEFT JOIN created c
    ON c.db_name = r.db_name AND c.table_schema = r.table_schema AND c.table_name = r.table_name
    AND c.target_commit_ts >= r.request_ts
QUALIFY row_number() OVER (
    PARTITION BY r.db_name, r.table_schema, r.table_name, r.request_id
    ORDER BY c.target_commit_ts, c.curr_table_version, c.run_id
) = 1
"""


def delivery_version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery versions with no notification, which a notification-driven sync would miss."""
    return feeds.delivery_gaps(read_table(spark, data_dir, "notifications"))


DELIVERY_VERSION_GAPS_SQL = """
SELECT db_name, view_name,
    lag(delivery_version) OVER (PARTITION BY db_name, view_name ORDER BY delivery_version) + 1 AS first_missing,
    delivery_version - 1 AS last_missing, min(notification_ts) AS noticed_ts
FROM notifications WHERE view_name IS NOT NULL AND delivery_version IS NOT NULL
GROUP BY db_name, view_name, delivery_version
QUALIFY first_missing <= last_missing
"""
