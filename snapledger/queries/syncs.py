"""End-to-end syncs, driven by fingerprints or change feeds. Each writes to its own store and reports from it."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapledger import schemas
from snapledger.functions.names import snapshot_name
from snapledger.functions.sql import aliased_exprs
from snapledger.functions.times import (
    local_to_instant,
    instant,
    local_date,
    scheduled_instant,
)
from snapledger.operators.feeds import (
    bootstrap_feed,
    catalog_change_feed,
    latest_notifications,
)
from snapledger.operators.history import IS_CREATED, IS_LISTED
from snapledger.plans.daily import backfill
from snapledger.plans.sync import sync_database
from snapledger.plans.verify import rescan
from snapledger.queries.content import SOURCE_TABLES
from snapledger.queries.defaults import (
    DELTA_FEED_START,
    EXPORT_TIME,
    FIRST_LOAD_TS,
    PROVIDER,
)
from snapledger.queries.terms_sql import (
    OBJECT_DAY_WINDOW,
    CONTENT_CTES,
    DAILY_SYNC_CTES,
    LATEST_DELIVERY_ORDER,
    NO_HISTORY_TS,
    STORE_CTES,
    eastern_to_utc_sql,
    table_counts_sql,
)
from snapledger.settings import Settings
from snapledger.sources.packed import DailyExports
from snapledger.sources.records import read_table
from snapledger.sources.tables import TableSource
from snapledger.storage.files import Workspace
from snapledger.storage.store import Store

FIRST_LOAD_TABLES = SOURCE_TABLES[:10]

# Select the requests processed on each day. Expects a ``requests`` CTE: states with ``request`` and ``request_ts``.
_SERVED_REQUESTS_CTES = f"""
    progress AS (
        SELECT 0::bigint AS day_no, NULL::timestamptz AS mark, []::varchar[] AS served
        UNION ALL
        SELECT p.day_no + 1, greatest(mark, max(last_altered)), served || coalesce(list(request), [])
        FROM progress p LEFT JOIN requests r
            ON r.day_no = p.day_no + 1
            AND request_ts > coalesce(mark, {NO_HISTORY_TS}) AND NOT list_contains(served, request)
        WHERE p.day_no < (SELECT max(day_no) FROM states) GROUP BY p.day_no, mark, served
    ),
    copied AS (
        SELECT r.* FROM requests r JOIN progress p ON r.day_no = p.day_no + 1
        WHERE request_ts > coalesce(mark, {NO_HISTORY_TS}) AND NOT list_contains(served, request)
    )
"""


def sync_database_first_load(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str] = FIRST_LOAD_TABLES,
    now: datetime = FIRST_LOAD_TS,
) -> DataFrame:
    """Snapshot a directory of tables with different schemas and return the recorded manifest."""
    store = Store.inside(Workspace(spark, "first-load"))
    sync_database(TableSource.from_folder(spark, data_dir, only=tables), store, now=now)
    return store.log.read().select(
        "table_name",
        "run_id",
        "action",
        "curr_schema_name",
        "curr_table_version",
        snapshot_name().alias("snapshot_name"),
        "prev_table_version",
        "source_row_count",
        "target_row_count",
        "source_fingerprint",
        "target_fingerprint",
        "target_bytes",
    )


SYNC_DATABASE_FIRST_LOAD_SQL = f"""
SELECT table_name, epoch_ms(TIMESTAMP '2024-01-01 09:00:00') AS run_id, 'CREATE' AS action,
    'MAIN_2024_01_01' AS curr_schema_name, 1 AS curr_table_version, table_name || '_000001' AS snapshot_name,
    NULL::int AS prev_table_version, row_count AS source_row_count, row_count AS target_row_count
FROM ({table_counts_sql(FIRST_LOAD_TABLES)})
"""


def sync_daily_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily full syncs of a database with many objects and return all resulting manifests."""
    store = Store.inside(Workspace(spark, "daily-sync"))
    backfill(DailyExports.read(spark, data_dir), store, EXPORT_TIME)
    manifests = store.log.read().filter(IS_LISTED)
    return manifests.select(
        "run_id",
        *schemas.NAME_KEY,
        "action",
        "request_ts",
        "prev_schema_name",
        "prev_table_version",
        "curr_schema_name",
        "curr_table_version",
        "source_commit_ts",
        "target_row_count",
        "target_fingerprint",
    )


SYNC_DAILY_BY_FINGERPRINT_SQL = f"""
WITH {DAILY_SYNC_CTES}
SELECT run_id, table_schema, table_name, action, sync_ts AS request_ts, previous_namespace AS prev_schema_name,
    nullif(version - 1, 0) AS prev_table_version, namespace AS curr_schema_name, version AS curr_table_version,
    last_altered AS source_commit_ts, row_count AS target_row_count
FROM manifests
"""


def sync_daily_by_catalog_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily incremental syncs driven by catalog timestamps, scanning only the objects that are copied."""
    exports = DailyExports.read(spark, data_dir)
    store = Store.inside(Workspace(spark, "catalog-feed-sync"))
    for day in exports.days:
        source = exports.on(day)
        now = scheduled_instant(day, EXPORT_TIME)
        sync_database(source, store, catalog_change_feed(source.inventory(), now), now)
    manifests = store.log.read().filter(IS_LISTED)
    return manifests.select(
        "run_id",
        *schemas.NAME_KEY,
        "action",
        "curr_schema_name",
        "curr_table_version",
        "source_commit_ts",
        "target_row_count",
        "target_fingerprint",
    )


SYNC_DAILY_BY_CATALOG_FEED_SQL = f"""
WITH RECURSIVE {CONTENT_CTES},
requests AS (
    SELECT *, json_array(table_schema, table_name, epoch_us(last_altered))::varchar AS request, sync_ts AS request_ts
    FROM states
),
{_SERVED_REQUESTS_CTES}, {STORE_CTES}
SELECT run_id, table_schema, table_name, action, namespace AS curr_schema_name, version AS curr_table_version,
    last_altered AS source_commit_ts, row_count AS target_row_count, NULL::bigint AS target_fingerprint
FROM manifests
"""


def sync_daily_by_notifications(
    spark: SparkSession,
    data_dir: str,
    db_name: str = "INBOUND",
    cutoff: datetime = DELTA_FEED_START,
) -> DataFrame:
    """Run an initial load and daily incremental syncs from provider notifications; return one row per snapshot."""
    exports = DailyExports.read(spark, data_dir)
    store = Store.inside(Workspace(spark, "notification-sync"), db_name=db_name)
    notifications = read_table(spark, data_dir, "notifications")
    for day in exports.days:
        source = exports.on(day)
        now = scheduled_instant(day, EXPORT_TIME)
        sent_notifications = notifications.filter(
            (notifications.db_name == db_name)
            & (local_to_instant("notification_ts", PROVIDER.time_zone) <= instant(now))
        )
        if day == exports.first_day:
            feed = bootstrap_feed(
                sent_notifications,
                store.labelled(source.inventory()),
                PROVIDER,
                before=cutoff,
            )
        else:
            feed = latest_notifications(sent_notifications, PROVIDER, since=cutoff)
        sync_database(source, store, feed, now)
    created_snapshots = store.log.read().filter(IS_CREATED)
    return created_snapshots.selectExpr(
        "table_name",
        "curr_table_version AS version",
        "run_id",
        "request_ts",
        "curr_schema_name",
        "source_commit_ts",
        "target_row_count",
    )


SYNC_DAILY_BY_NOTIFICATIONS_SQL = f"""
WITH RECURSIVE {CONTENT_CTES},
requests AS (
    SELECT states.*, {eastern_to_utc_sql("ingestion_ts")} AS request_ts,
        json_array(ingestion_ts, notification_ts, delivery_version, resource_id)::varchar AS request
    FROM states JOIN notifications ON view_name = table_name
    WHERE db_name = 'INBOUND' AND table_schema = 'DELIVERY' AND {eastern_to_utc_sql("notification_ts")} <= sync_ts
        AND (ingestion_ts < TIMESTAMP '2024-11-02') = (day_no = 1)
    QUALIFY row_number() OVER (PARTITION BY seen_on, view_name ORDER BY {LATEST_DELIVERY_ORDER}) = 1
),
{_SERVED_REQUESTS_CTES}, {STORE_CTES}
SELECT table_name, version, epoch_ms(sync_ts) AS run_id, request_ts,
    strftime(timezone('UTC', request_ts), 'DELIVERY_%Y_%m_%d') AS curr_schema_name,
    last_altered AS source_commit_ts, row_count AS target_row_count
FROM snapshots
"""


def sync_feed_then_full_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the second day from a feed and all other days by fingerprint, picking up changes the feed missed."""
    exports = DailyExports.read(spark, data_dir)
    store = Store.inside(Workspace(spark, "mixed-sync"))
    for day_index, day in enumerate(exports.days):
        source = exports.on(day)
        now = scheduled_instant(day, EXPORT_TIME)
        feed = catalog_change_feed(source.inventory(), now) if day_index == 1 else None
        sync_database(
            source, store, feed, now, Settings(keep_runs=None, high_water_mark=False)
        )
    created_snapshots = store.log.read().filter(IS_CREATED)
    return rescan(store, created_snapshots, fingerprints=False).select(
        *schemas.NAME_KEY,
        *aliased_exprs(version="curr_table_version"),
        local_date("create_ts").alias("copied_on"),
        *aliased_exprs(
            reason="reason",
            has_fingerprint="target_fingerprint IS NOT NULL",
            row_count="found_rows",
        ),
    )


SYNC_FEED_THEN_FULL_SCAN_SQL = f"""
WITH {CONTENT_CTES},
looked_at AS (
    FROM states
    QUALIFY day_no <> 2 OR lag(day_no) OVER {OBJECT_DAY_WINDOW} IS NULL
        OR last_altered IS DISTINCT FROM lag(last_altered) OVER {OBJECT_DAY_WINDOW}
),
copied AS (
    SELECT *, CASE WHEN day_no = 2 THEN 'requested' WHEN lag(day_no) OVER {OBJECT_DAY_WINDOW} IS NULL THEN 'new'
                   WHEN lag(day_no) OVER {OBJECT_DAY_WINDOW} = 2 THEN 'unchecked'
                   WHEN content <> lag(content) OVER {OBJECT_DAY_WINDOW} THEN 'changed' END AS reason
    FROM looked_at QUALIFY reason IS NOT NULL
),
{STORE_CTES}
SELECT table_schema, table_name, version, seen_on AS copied_on, reason, day_no <> 2 AS has_fingerprint, row_count
FROM snapshots
"""
