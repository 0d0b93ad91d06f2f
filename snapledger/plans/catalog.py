"""Expose a database to SQL consumers as permanent views in the session catalog."""

import re

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from snapledger.functions.sql import quoted
from snapledger.schemas import NAME_KEY
from snapledger.session import run_concurrently, freeze, pages
from snapledger.storage.database import Database
from snapledger.storage.snapshots import Snapshot, SnapshotFolder
from snapledger.storage.store import Store

LOG_SCHEMA = "ledger_logs"
SNAPSHOT_SCHEMA = "ledger_snapshots"


def create_views(database: Database, prefix: str) -> DataFrame:
    """Create the view ``<prefix><schema>.<name>`` for every object, and return the object-to-view mapping.

    This database owns the prefixed schemas, so views in them with no matching object are dropped. Catalog
    identifiers are case-insensitive and allow only letters, digits and underscores, so other characters become
    underscores. If names then collide, all but one get a short hash suffix.

    A path-based SQL query cannot specify partition column types. The view of a partitioned snapshot therefore reads
    an external table in ``<prefix>ledger_snapshots``, which declares the types and preserves partition pruning.

    Views are replaced one by one, so SQL consumers can briefly see a mix of two runs. Readers of
    ``Target.published()`` never do.
    """
    if not prefix:
        raise ValueError(
            "a prefix keeps the published schemas apart from the catalog's own"
        )
    spark = database.listing.sparkSession
    external_schema = _schema_name(prefix, SNAPSHOT_SCHEMA)
    table_name_expr = "if(size(partition_columns) > 0, concat('snapshot_', md5(concat(store_root, location))), NULL)"
    views = freeze(
        _with_view_names(database.entries, prefix).withColumn(
            "external_table", F.expr(table_name_expr)
        )
    )

    def create_snapshot_view(view: Row) -> None:
        path = SnapshotFolder(spark, view.store_root).path(view.location)
        relation = (
            f"{external_schema}.{view.external_table}"
            if view.external_table
            else f"parquet.{quoted(path)}"
        )
        if view.external_table and not spark.catalog.tableExists(relation):
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {external_schema}")
            spark.catalog.createTable(
                relation, path, "parquet", Snapshot.of(view).columns
            )
        columns = ", ".join(map(quoted, Snapshot.of(view).columns.names))
        qualified_name = f"{quoted(view.view_schema)}.{quoted(view.view_name)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} AS SELECT {columns} FROM {relation}"
        )

    for (schema,) in views.select("view_schema").distinct().toLocalIterator():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
        expected_views = views.filter(F.col("view_schema") == schema)
        for page in pages(expected_views):
            run_concurrently(spark, create_snapshot_view, page)
        existing_views = spark.sql(f"SHOW VIEWS IN {quoted(schema)}").filter(
            "NOT isTemporary"
        )
        for view in existing_views.join(
            expected_views, F.col("viewName") == F.col("view_name"), "left_anti"
        ).toLocalIterator():
            spark.sql(f"DROP VIEW {quoted(schema)}.{quoted(view.viewName)}")
    _drop_unused_tables(spark, external_schema, views)
    return views.select(*NAME_KEY, "view_schema", "view_name")


def create_log_views(store: Store, prefix: str) -> None:
    """Create the views ``remote_object_log`` and ``remote_log`` (the call log) in ``<prefix>ledger_logs``.

    The views always reflect the current logs.
    """
    schema = _schema_name(prefix, LOG_SCHEMA)
    store.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, log in (("remote_object_log", store.log), ("remote_log", store.calls)):
        store.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {log.as_sql()}")


def _schema_name(prefix: str, name: str) -> str:
    return quoted(re.sub(r"\W", "_", prefix + name, flags=re.ASCII))


def _drop_unused_tables(spark: SparkSession, schema: str, views: DataFrame) -> None:
    """Drop snapshot tables that no view references. They are external, so only their catalog entries are removed."""
    if not spark.catalog.databaseExists(schema):
        return
    is_snapshot_table = "NOT isTemporary AND tableName RLIKE '^snapshot_[0-9a-f]{32}$'"
    tables = spark.sql(f"SHOW TABLES IN {schema}").filter(is_snapshot_table)
    for table in tables.join(
        views, F.col("tableName") == F.col("external_table"), "left_anti"
    ).toLocalIterator():
        spark.sql(f"DROP TABLE {schema}.{table.tableName}")


def _with_view_names(entries: DataFrame, prefix: str) -> DataFrame:
    sanitized_cols = {
        "view_schema": F.lower(
            F.regexp_replace(F.concat(F.lit(prefix), "table_schema"), r"\W", "_")
        ),
        "view_name": F.lower(F.regexp_replace("table_name", r"\W|^$", "_")),
    }
    priority_order = "lower(table_name) <> view_name, table_schema, table_name"
    is_first = f"row_number() OVER (PARTITION BY view_schema, view_name ORDER BY {priority_order}) = 1"
    suffixed_name = (
        "concat(view_name, '_', left(md5(to_json(array(table_schema, table_name))), 8))"
    )
    return entries.withColumns(sanitized_cols).withColumn(
        "view_name", F.expr(f"if({is_first}, view_name, {suffixed_name})")
    )
