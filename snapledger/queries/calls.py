"""Operational reports built from the call log and worker slot assignments."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import calls, workers
from snapledger.queries.terms_sql import SLOT_KEY, SLOT_ENDS_CTE, SNAPSHOT_NAME_EXPR
from snapledger.sources.records import read_table


def search_run_log(
    spark: SparkSession, data_dir: str, text: str = "price_daily"
) -> DataFrame:
    """Search log messages for ``text``, such as an object name, and return each match's timestamp and session."""
    return calls.search_run_log(read_table(spark, data_dir, "run_log"), text)


SEARCH_RUN_LOG_SQL = """
SELECT log_id, db_name, create_ts, session_id, method, status, len(hits)::int AS matching_lines, hits[1] AS first_line
FROM (
    SELECT *, [line FOR line IN string_split(message, chr(13)) IF contains(lower(line), 'price_daily')] AS hits
    FROM run_log
)
WHERE len(hits) > 0
"""


def call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each call's start and end events to report outcomes, durations and unfinished calls."""
    return calls.call_durations(read_table(spark, data_dir, "run_log"))


CALL_DURATIONS_SQL = """
SELECT log_id, db_name, session_id, method, create_ts AS begin_ts,
    coalesce(nullif(lead(status) OVER calls, 'BEGIN'), 'UNFINISHED') AS outcome,
    if(outcome = 'UNFINISHED', NULL, lead(create_ts) OVER calls) AS end_ts,
    (epoch_us(end_ts) - epoch_us(create_ts)) // 1000 AS duration_ms
FROM run_log WHERE status IN ('BEGIN', 'END', 'FAILURE')
WINDOW calls AS (PARTITION BY db_name, session_id, method ORDER BY create_ts, log_id)
QUALIFY status = 'BEGIN'
"""


def copy_events_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each session's copy events from log messages and flag whether each copy is in the object log."""
    return calls.copy_events(
        read_table(spark, data_dir, "run_log"),
        read_table(spark, data_dir, "object_log"),
    )


COPY_EVENTS_FROM_MESSAGES_SQL = rf"""
WITH pieces AS (SELECT *, string_split(message, chr(13)) AS pieces FROM run_log),
lines AS (
    SELECT log_id, (generate_subscripts(pieces, 1) - 1)::int AS line_no, db_name, session_id, status,
        unnest(pieces) AS line
    FROM pieces
),
copies AS (
    SELECT *, line[instr(line, 'COPY ') + 5:] AS rest, instr(rest, ' TO ') AS cut
    FROM lines WHERE regexp_matches(line, '^\d\d:\d\d:\d\d +COPY ') AND cut > 0
)
SELECT log_id, line_no, db_name, session_id, status, line[:8] AS clock, left(rest, cut - 1) AS source_name,
    rest[cut + 4:] AS target_name,
    (db_name, rest[cut + 4:]) IN (
        SELECT db_name, curr_schema_name || '.' || {SNAPSHOT_NAME_EXPR} FROM object_log WHERE action = 'CREATE'
    ) AS recorded
FROM copies
"""


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed calls by method and error code."""
    return calls.failure_causes(read_table(spark, data_dir, "run_log"))


FAILURE_CAUSES_SQL = r"""
SELECT method, coalesce(regexp_extract_all(message, 'err\.code: ([^\r]*)', 1)[1], 'none') AS err_code,
    count(*) AS failure_count, count(DISTINCT db_name) AS database_count,
    min(create_ts) AS first_ts, max(create_ts) AS last_ts,
    last(regexp_extract_all(message, 'err\.message: ([^\r]*)', 1)[1] ORDER BY create_ts, log_id) AS last_message
FROM run_log WHERE status = 'FAILURE' GROUP BY 1, 2
"""


def sync_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive sync failures per database, with the time to recovery."""
    return calls.sync_outages(read_table(spark, data_dir, "run_log"))


SYNC_OUTAGES_SQL = """
WITH outcomes AS (
    SELECT *, count(*) FILTER (status = 'END') OVER (PARTITION BY db_name ORDER BY create_ts DESC, log_id DESC) AS spell
    FROM run_log WHERE method = 'SYNC' AND status IN ('END', 'FAILURE')
)
SELECT first(log_id ORDER BY create_ts, log_id) AS first_log_id, db_name, min(create_ts) AS started_ts,
    count(*) FILTER (status = 'FAILURE') AS failure_count, max(create_ts) FILTER (status = 'END') AS recovered_ts,
    (epoch_us(recovered_ts) - epoch_us(started_ts)) // 1000000 AS outage_seconds
FROM outcomes GROUP BY db_name, spell HAVING failure_count > 0
"""


def latest_worker_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known status of each worker slot."""
    return workers.get_latest_status(
        read_table(spark, data_dir, "worker_slots"),
        read_table(spark, data_dir, "run_log"),
    )


LATEST_WORKER_STATUS_SQL = f"""
WITH newest AS (
    FROM run_log WHERE status IN ('BEGIN', 'END', 'FAILURE')
    QUALIFY row_number() OVER (PARTITION BY {SLOT_KEY} ORDER BY create_ts DESC, log_id DESC) = 1
)
SELECT s.db_name, s.scheduler_session_id, s.partition_id, s.method, s.create_ts,
    coalesce(status, 'WAIT TO COMPLETE') AS status, coalesce(session_id, 0) AS worker_session_id,
    n.create_ts AS status_ts
FROM worker_slots s LEFT JOIN newest n
    ON n.db_name = s.db_name AND n.scheduler_session_id = s.scheduler_session_id AND n.partition_id = s.partition_id
    AND n.method = s.method AND n.create_ts > s.create_ts
"""


def worker_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize worker durations for each parallel call to show whether a straggler dominated its run time."""
    return workers.compute_straggler_stats(
        read_table(spark, data_dir, "worker_slots"),
        read_table(spark, data_dir, "run_log"),
    )


WORKER_LONG_TAIL_SQL = f"""
WITH {SLOT_ENDS_CTE}, timed AS (SELECT *, micros // 1000 AS ms FROM slot_ends)
SELECT db_name, scheduler_session_id, method, create_ts, count(*) AS slot_count, count(ms) AS finished_count,
    max(ms) AS longest_ms, avg(ms) AS mean_ms,
    first(partition_id ORDER BY ms DESC, partition_id) FILTER (ms IS NOT NULL) AS slowest_partition,
    first(task_count ORDER BY ms DESC, partition_id) FILTER (ms IS NOT NULL) AS slowest_task_count
FROM timed GROUP BY ALL
"""
