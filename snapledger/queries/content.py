"""Queries for source inventory, fingerprints and day-over-day changes."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from snapledger import schemas
from snapledger.operators import content
from snapledger.queries.terms_sql import (
    OBJECT_DAY_WINDOW,
    CONTENT_CTES,
    table_counts_sql,
)
from snapledger.sources.packed import DailyExports
from snapledger.sources.records import read_table
from snapledger.sources.tables import SourceTable, TableSource

SOURCE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)


def catalog_inventory(
    spark: SparkSession, data_dir: str, table_names: Collection[str] = SOURCE_TABLES
) -> DataFrame:
    """List the type, size, row count and last-modified time of a directory's tables and an open orders view."""
    open_orders = SourceTable(
        lambda: read_table(spark, data_dir, "orders").filter("o_orderstatus = 'O'"),
        schemas.VIEW,
    )
    source = TableSource.from_folder(spark, data_dir, only=table_names).with_tables(
        {("MAIN", "OPEN_ORDERS"): open_orders}
    )
    return source.catalog_inventory("SOURCE")


CATALOG_INVENTORY_SQL = f"""
SELECT table_name, 'SOURCE' AS table_catalog, 'MAIN' AS table_schema, 'BASE TABLE' AS table_type, row_count
FROM ({table_counts_sql(SOURCE_TABLES)})
UNION ALL SELECT 'OPEN_ORDERS', 'SOURCE', 'MAIN', 'VIEW', NULL
"""


def fingerprint_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Collection[str] = SOURCE_TABLES,
    count_only: Collection[str] = ("pages", "conversations"),
) -> DataFrame:
    """Fingerprint tables with different schemas in a single job. Tables in ``count_only`` get only a row count."""
    source = TableSource.from_folder(spark, data_dir, only=table_names).unchecked(
        *(("MAIN", name) for name in count_only)
    )
    return source.fingerprint_tables().selectExpr(
        "table_name", "fingerprint IS NOT NULL AS checked", "row_count", "fingerprint"
    )


FINGERPRINT_TABLES_SQL = f"""
SELECT table_name, table_name NOT IN ('pages', 'conversations') AS checked, row_count
FROM ({table_counts_sql(SOURCE_TABLES)})
"""


def fingerprint_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each object's daily fingerprint and identify duplicate content."""
    exports = DailyExports.read(spark, data_dir)
    return content.find_duplicate_content(exports.listings, exports.rows)


FINGERPRINT_OBJECTS_SQL = f"""
WITH {CONTENT_CTES}
SELECT table_schema, table_name, seen_on, row_count, count(*) OVER alike AS equal_count,
    min(seen_on) OVER alike AS first_seen_on
FROM states WINDOW alike AS (PARTITION BY content)
"""


def snapshot_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level diff of objects whose fingerprint changed between the first and last day."""
    exports = DailyExports.read(spark, data_dir)
    return content.row_diff(
        exports.listings, exports.rows, exports.first_day, exports.last_day
    ).select(
        *schemas.NAME_KEY,
        "record_id",
        "entity_code",
        "note",
        "event_ts",
        "amount",
        "count_before",
        "count_after",
    )


SNAPSHOT_ROW_DIFF_SQL = f"""
WITH {CONTENT_CTES},
compared AS (
    SELECT table_schema, table_name, min(seen_on) AS first_on, max(seen_on) AS last_on
    FROM states GROUP BY ALL HAVING min(day_no) = 1 AND bool_or(is_last_day)
)
SELECT table_schema, table_name, record_id, entity_code, note, event_ts, amount,
    count(*) FILTER (seen_on = first_on) AS count_before, count(*) FILTER (seen_on = last_on) AS count_after
FROM numbered_rows JOIN compared USING (table_schema, table_name)
GROUP BY 1, 2, 3, 4, 5, 6, 7, payload_id HAVING count_before <> count_after
"""


def feed_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate catalog timestamps as a replacement for fingerprints, reporting missed changes and redundant copies."""
    exports = DailyExports.read(spark, data_dir)
    return content.evaluate_timestamp_feed(exports.listings, exports.rows)


FEED_BLIND_SPOTS_SQL = f"""
WITH {CONTENT_CTES}, steps AS (SELECT *, lag(seen_on) OVER {OBJECT_DAY_WINDOW} AS previous_on FROM states)
SELECT table_schema, table_name, n.seen_on, previous_on, n.table_type,
    n.last_altered IS DISTINCT FROM o.last_altered AS time_changed, n.content <> o.content AS content_changed,
    CASE WHEN time_changed AND content_changed THEN 'caught' WHEN content_changed THEN 'missed'
         WHEN time_changed THEN 'wasted' ELSE 'quiet' END AS verdict
FROM steps n JOIN states o USING (table_schema, table_name) WHERE o.seen_on = previous_on
"""


def approx_object_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rows across each object's daily copies to show where full copies are most redundant."""
    return content.object_redundancy(
        read_table(spark, data_dir, "source_rows"), "record_id"
    )


def approx_changed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each object that changed between days, to distinguish small updates from full reloads."""
    exports = DailyExports.read(spark, data_dir)
    return content.changed_share(exports.listings, exports.rows)
