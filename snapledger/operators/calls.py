"""Reports on the call log, which records a BEGIN row followed by an END or FAILURE row for each call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions import messages
from snapledger.functions.names import snapshot_name
from snapledger.functions.sql import aliased_exprs
from snapledger.functions.times import elapsed_millis, elapsed_seconds
from snapledger.operators.history import IS_CREATED
from snapledger.operators.ordered import GroupedRows, RunningAggregate, apply_per_group
from snapledger.operators.skew import join_lookup
from snapledger.schemas import DATABASE_KEY

# Log ids are unique but not chronological, so they are only used to break ties.
LOG_ORDER = ("create_ts", "log_id")

# SQL predicates for call log rows that end a call, and for rows that either begin or end one.
IS_TERMINAL_STATUS = "status IN ('END', 'FAILURE')"
IS_LIFECYCLE_STATUS = "status IN ('BEGIN', 'END', 'FAILURE')"


def search_run_log(calls: DataFrame, text: str) -> DataFrame:
    """Return rows whose message contains ``text``, using a literal, case-insensitive match.

    Each row includes the number of matching lines and the first such line.
    """
    search_term = F.lower(F.lit(text))
    return (
        calls.filter(F.lower("message").contains(search_term))
        .withColumn(
            "hits",
            F.filter(
                messages.lines(), lambda line: F.lower(line).contains(search_term)
            ),
        )
        .selectExpr(
            "log_id",
            "db_name",
            "create_ts",
            "session_id",
            "method",
            "status",
            "size(hits) AS matching_lines",
            "get(hits, 0) AS first_line",
        )
    )


def call_audit_trail(calls: DataFrame) -> DataFrame:
    """Parse object and schema events from the call messages alone, returning one row per event line.

    ``event`` is copy, view (published) or drop, with a snapshot as the ``subject``; switch, with a published schema as
    the ``subject``; or drop_namespace. Copy and view events also have an ``object_name``.
    """
    lines = calls.filter("status <> 'BEGIN'").withColumn(
        "line", F.explode(messages.lines())
    )
    events = lines.withColumn("told", messages.parse_event("line")).filter(
        "told IS NOT NULL"
    )
    return events.select(*DATABASE_KEY, "session_id", "method", "log_id", "told.*")


def call_durations(calls: DataFrame) -> DataFrame:
    """Compute call durations by pairing each BEGIN with the next lifecycle row for the same session and method.

    A call is UNFINISHED unless that row is an END or FAILURE.
    """
    group_keys = [*DATABASE_KEY, "session_id", "method"]

    def add_next_event(grouped: GroupedRows, df: DataFrame) -> DataFrame:
        return grouped.after(
            df,
            LOG_ORDER,
            following=RunningAggregate("min", "struct(create_ts, log_id, status)"),
        )

    return (
        apply_per_group(
            calls.filter(IS_LIFECYCLE_STATUS).select(*group_keys, *LOG_ORDER, "status"),
            group_keys,
            add_next_event,
        )
        .filter("status = 'BEGIN'")
        .selectExpr(
            "log_id",
            *group_keys,
            "create_ts AS begin_ts",
            "if(following.status <> 'BEGIN', following.status, 'UNFINISHED') AS outcome",
            "if(following.status <> 'BEGIN', following.create_ts, NULL) AS end_ts",
        )
        .withColumn("duration_ms", elapsed_millis("begin_ts", "end_ts"))
    )


def sync_outages(calls: DataFrame) -> DataFrame:
    """Return one row per series of consecutive sync failures in a database, with its recovery time, if any."""
    outcomes = calls.filter(f"method = 'SYNC' AND {IS_TERMINAL_STATUS}").select(
        *DATABASE_KEY, *LOG_ORDER, "status"
    )
    recovery = RunningAggregate(
        "min", "if(status = 'END', struct(create_ts, log_id), NULL)"
    )
    return (
        GroupedRows(DATABASE_KEY)
        .after(outcomes, LOG_ORDER, recovery=recovery)
        .filter("status = 'FAILURE'")
        .groupBy(*DATABASE_KEY, "recovery")
        .agg(
            *aliased_exprs(
                onset="min(struct(create_ts, log_id))", failure_count="count(*)"
            )
        )
        .selectExpr(
            "onset.log_id AS first_log_id",
            *DATABASE_KEY,
            "onset.create_ts AS started_ts",
            "failure_count",
            "recovery.create_ts AS recovered_ts",
        )
        .withColumn("outage_seconds", elapsed_seconds("started_ts", "recovered_ts"))
    )


def copy_events(calls: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per COPY message line, with a ``recorded`` flag for whether the copy is in the object log."""
    events = (
        calls.filter(F.col("message").contains(messages.COPY_MARKER))
        .select("*", F.posexplode(messages.lines()).alias("line_no", "line"))
        .filter(messages.is_copy_line("line"))
        .select(
            "log_id",
            "line_no",
            *DATABASE_KEY,
            "session_id",
            "status",
            *messages.parse_copy_line("line"),
        )
    )
    target_name = F.concat("curr_schema_name", F.lit("."), snapshot_name()).alias(
        "target_name"
    )
    logged_copies = (
        log.filter(IS_CREATED)
        .select(*DATABASE_KEY, target_name, *aliased_exprs(logged="true"))
        .distinct()
    )
    return join_lookup(
        events, logged_copies, [*DATABASE_KEY, "target_name"]
    ).selectExpr(*events.columns, "logged IS NOT NULL AS recorded")


def extract_failures(calls: DataFrame) -> DataFrame:
    """Return the FAILURE rows with the ``err_code`` and ``err_text`` of the first error in each message."""
    return calls.filter("status = 'FAILURE'").withColumns(
        {
            "err_code": F.coalesce(
                messages.text_after(messages.ERROR_CODE_MARKER), F.lit("none")
            ),
            "err_text": messages.text_after(messages.ERROR_TEXT_MARKER),
        }
    )


def failure_causes(calls: DataFrame) -> DataFrame:
    """Aggregate failed calls by method and error code.

    Returns the failure count, affected database count, first and last timestamps, and latest error message.
    """
    return (
        extract_failures(calls)
        .groupBy("method", "err_code")
        .agg(
            *aliased_exprs(
                failure_count="count(*)",
                database_count="count(DISTINCT db_name)",
                first_ts="min(create_ts)",
                last_ts="max(create_ts)",
                last_message="max_by(err_text, struct(create_ts, log_id))",
            )
        )
    )
