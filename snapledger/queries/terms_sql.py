"""DuckDB SQL fragments shared by several queries."""

from collections.abc import Iterable

OBJECT_KEY = "db_name, table_schema, table_name"
SNAPSHOT_KEY = f"{OBJECT_KEY}, curr_schema_name, curr_table_version"
SLOT_KEY = "db_name, scheduler_session_id, partition_id, method"
SNAPSHOT_NAME_EXPR = "printf('%s_%06d', table_name, curr_table_version)"
NO_HISTORY_TS = "TIMESTAMPTZ '2000-01-01 00:00:00+00'"
COMPLETE_REQUEST_PREDICATE = """
    table_schema IS NOT NULL AND table_name IS NOT NULL AND request_id IS NOT NULL AND request_ts IS NOT NULL
"""
LATEST_DELIVERY_ORDER = """
    ingestion_ts DESC, notification_ts DESC NULLS LAST, delivery_version DESC NULLS LAST, resource_id DESC NULLS LAST
"""

SOURCES_CTE = "sources AS (SELECT * FROM catalog_tables WHERE layer = 'source' AND table_schema <> 'INFORMATION_SCHEMA')"

LOG_CTES = f"""
    listed AS (SELECT * FROM object_log WHERE action IN ('CREATE', 'REFERENCE')),
    created AS (SELECT * FROM object_log WHERE action = 'CREATE'),
    dropped AS (SELECT DISTINCT {SNAPSHOT_KEY}, true AS is_dropped FROM object_log WHERE action = 'DROP'),
    latest AS (
        SELECT * FROM object_log
        QUALIFY row_number() OVER (PARTITION BY {OBJECT_KEY} ORDER BY curr_table_version DESC, run_id DESC) = 1
    ),
    marks AS (SELECT db_name, max(source_commit_ts) AS mark FROM object_log GROUP BY ALL),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY db_name ORDER BY run_id DESC) - 1 AS age
        FROM (SELECT DISTINCT db_name, run_id FROM listed)
    ),
    intact AS (
        SELECT db_name, run_id, 1 - row_number() OVER (PARTITION BY db_name ORDER BY run_id DESC) AS selector
        FROM runs ANTI JOIN (SELECT db_name, run_id FROM listed JOIN dropped USING ({SNAPSHOT_KEY})) USING (db_name, run_id)
    )
"""

# Each worker slot with the elapsed microseconds to its first END row, or null if there is none within three hours.
SLOT_ENDS_CTE = """
    slot_ends AS (
        SELECT *, (
            SELECT epoch_us(min(l.create_ts)) FROM run_log l
            WHERE l.db_name = s.db_name AND l.scheduler_session_id = s.scheduler_session_id
                AND l.partition_id = s.partition_id AND l.method = s.method AND status = 'END'
                AND l.create_ts > s.create_ts AND l.create_ts <= s.create_ts + INTERVAL 3 HOUR
        ) - epoch_us(s.create_ts) AS micros
        FROM worker_slots s
    )
"""

# Identical rows share a ``payload_id``. ``content`` is the sorted list of ids, so it matches for equal row multisets.
CONTENT_CTES = """
    numbered_rows AS (
        SELECT *, dense_rank() OVER (
            ORDER BY record_id, entity_code, note, event_ts, amount, reading + 0, is_active, to_json(tags)::varchar,
                to_json(list_sort(map_entries(attrs)))::varchar, to_json(origin)::varchar
        ) AS payload_id
        FROM source_rows
    ),
    contents AS (
        SELECT table_schema, table_name, seen_on, list(payload_id ORDER BY payload_id) AS content,
            count(*) AS row_count, sum(amount)::decimal(28, 4) AS amount_sum
        FROM numbered_rows GROUP BY ALL
    ),
    states AS (
        SELECT source_objects.*, coalesce(content, []) AS content, coalesce(row_count, 0) AS row_count, amount_sum,
            dense_rank() OVER (ORDER BY seen_on) AS day_no, seen_on = max(seen_on) OVER () AS is_last_day,
            timezone('UTC', seen_on + INTERVAL 9 HOUR) AS sync_ts,
            table_schema || strftime(seen_on, '_%Y_%m_%d') AS namespace
        FROM source_objects LEFT JOIN contents USING (table_schema, table_name, seen_on)
    )
"""

OBJECT_DAY_WINDOW = "(PARTITION BY table_schema, table_name ORDER BY seen_on)"

# Derive snapshot versions, runs and per-run manifests. Expects a ``copied`` CTE: the states that were snapshotted.
STORE_CTES = f"""
    snapshots AS (
        SELECT *, (row_number() OVER {OBJECT_DAY_WINDOW})::int AS version, lag(namespace) OVER {OBJECT_DAY_WINDOW} AS previous_namespace
        FROM copied
    ),
    store_runs AS (
        SELECT *, row_number() OVER (ORDER BY run_on DESC) - 1 AS age, run_on = min(run_on) OVER () AS is_oldest
        FROM (SELECT DISTINCT seen_on AS run_on, epoch_ms(sync_ts) AS run_id FROM snapshots)
    ),
    manifests AS (
        SELECT *, if(seen_on = run_on, 'CREATE', 'REFERENCE') AS action
        FROM store_runs JOIN snapshots ON seen_on <= run_on
        QUALIFY row_number() OVER (PARTITION BY run_id, table_schema, table_name ORDER BY version DESC) = 1
    )
"""

DAILY_SYNC_CTES = f"""
    {CONTENT_CTES},
    copied AS (SELECT * FROM states QUALIFY content IS DISTINCT FROM lag(content) OVER {OBJECT_DAY_WINDOW}),
    {STORE_CTES}
"""


def eastern_to_utc_sql(column: str) -> str:
    """SQL for a US/Eastern wall-clock time as an instant; DuckDB alone would take the later of a repeated hour."""
    later = f"timezone('US/Eastern', {column})"
    earlier = f"({later} - INTERVAL 3600 SECOND)"
    return f"if(timezone('US/Eastern', {earlier}) = {column}, {earlier}, {later})"


def table_counts_sql(tables: Iterable[str]) -> str:
    """Build SQL returning ``table_name`` and ``row_count`` for each of the given tables."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in tables
    )
