"""Schemas and key columns of the record tables.

An *object* is a table or view in a source database, and a *snapshot* is an immutable copy of it. A *run* is a
sync that copied at least one object. Its rows in the object log form its *manifest*, which lists one snapshot of
every object ever copied. Every record includes ``db_name``, so the same code handles one database or thousands.
"""

DATABASE_KEY = ("db_name",)
NAME_KEY = ("table_schema", "table_name")
OBJECT = (*DATABASE_KEY, *NAME_KEY)
SNAPSHOT = (*OBJECT, "curr_schema_name", "curr_table_version")
RUN_KEY = (*DATABASE_KEY, "run_id")
SLOT_KEY = (*DATABASE_KEY, "scheduler_session_id", "partition_id", "method")

SYSTEM_SCHEMA = "INFORMATION_SCHEMA"
BASE_TABLE = "BASE TABLE"
VIEW = "VIEW"

OBJECT_LOG_SCHEMA = """
    db_name string, run_id bigint, request_id bigint, request_ts timestamp,
    table_schema string, table_name string,
    prev_schema_name string, prev_table_version int, curr_schema_name string, curr_table_version int,
    source_fingerprint bigint, source_commit_ts timestamp, source_bytes bigint, source_row_count bigint,
    target_fingerprint bigint, target_commit_ts timestamp, target_bytes bigint, target_row_count bigint,
    action string, create_ts timestamp, fingerprint_check boolean
"""

RUN_LOG_SCHEMA = """
    log_id bigint, db_name string, create_ts timestamp, scheduler_session_id bigint, session_id bigint,
    partition_id bigint, method string, status string, message string
"""

CATALOG_TABLES_SCHEMA = """
    db_name string, layer string, table_schema string, table_name string, table_type string,
    bytes bigint, row_count bigint, last_altered timestamp
"""

CHANGE_FEED_SCHEMA = """
    db_name string, table_schema string, table_name string, bytes bigint,
    request_id bigint, request_ts timestamp, polled_ts timestamp
"""

NOTIFICATIONS_SCHEMA = """
    db_name string, view_name string, resource_id string, delivery_version bigint,
    ingestion_ts timestamp_ntz, notification_ts timestamp_ntz
"""

SCAN_RESULTS_SCHEMA = """
    db_name string, side string, table_schema string, table_name string,
    fingerprint bigint, row_count bigint, last_commit_ts timestamp, bytes bigint
"""

WORKER_SLOTS_SCHEMA = """
    db_name string, scheduler_session_id bigint, partition_id bigint, method string,
    task_count int, task_bytes bigint, create_ts timestamp
"""

SHARE_GRANTS_SCHEMA = """
    db_name string, privilege string, table_schema string, table_name string, granted_ts timestamp
"""

STORE_SCHEMAS_SCHEMA = "db_name string, schema_name string, create_ts timestamp"

SOURCE_OBJECTS_SCHEMA = """
    table_schema string, table_name string, seen_on date, table_type string, last_altered timestamp
"""

RECORD_TABLE_SCHEMAS = {
    "object_log": OBJECT_LOG_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "catalog_tables": CATALOG_TABLES_SCHEMA,
    "change_feed": CHANGE_FEED_SCHEMA,
    "notifications": NOTIFICATIONS_SCHEMA,
    "scan_results": SCAN_RESULTS_SCHEMA,
    "worker_slots": WORKER_SLOTS_SCHEMA,
    "share_grants": SHARE_GRANTS_SCHEMA,
    "store_schemas": STORE_SCHEMAS_SCHEMA,
    "source_objects": SOURCE_OBJECTS_SCHEMA,
}
