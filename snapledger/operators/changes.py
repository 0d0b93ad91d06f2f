"""Sync planning: select the objects to copy, assign their target locations and build the log records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.names import namespace
from snapledger.functions.times import instant
from snapledger.operators.feeds import as_requests, catalog_change_feed
from snapledger.operators.history import latest_rows
from snapledger.operators.skew import join_summary
from snapledger.schemas import DATABASE_KEY, NAME_KEY, OBJECT, SNAPSHOT, SYSTEM_SCHEMA

_MEASUREMENT_COLUMNS = ("fingerprint", "last_commit_ts", "bytes", "row_count")


def full_scan_requests(inventory: DataFrame, now: datetime) -> DataFrame:
    """Build a request for every source object with fingerprinting enabled, keeping the catalog columns."""
    return catalog_change_feed(inventory, now).selectExpr(
        "*", "true AS check_fingerprint"
    )


def match_inventory(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Keep requests for objects that exist in the source, and add their ``table_type`` and ``last_altered``."""
    source_objects = inventory.filter(f"table_schema <> '{SYSTEM_SCHEMA}'")
    return requests.join(
        source_objects.selectExpr(*OBJECT, "table_type", "last_altered"), list(OBJECT)
    )


def assign_next_versions(
    requests: DataFrame,
    latest_records: DataFrame,
    time_zone: str = "UTC",
    also: Sequence[str] = (),
) -> DataFrame:
    """Convert requests to tasks by adding each object's current and next location.

    Versions start at 1 and do not reset between dates; the namespace uses the request date. Null ``bytes``
    default to the size of the current snapshot, whose fingerprint is added as ``curr_fingerprint``.

    Args:
        latest_records: The latest log row for each object, such as the most recent manifest.
        also: Additional SQL expressions to select from ``latest_records``.
    """
    current = latest_records.selectExpr(
        *SNAPSHOT, "target_bytes", "target_fingerprint AS curr_fingerprint", *also
    )
    task_columns = {
        "next_schema_name": namespace(time_zone),
        "next_table_version": F.expr("coalesce(curr_table_version, 0) + 1"),
        "bytes": F.expr("coalesce(bytes, target_bytes)"),
    }
    return (
        requests.join(current, list(OBJECT), "left")
        .withColumns(task_columns)
        .drop("target_bytes")
    )


def filter_changed_objects(tasks: DataFrame) -> DataFrame:
    """Keep tasks that need a copy based on the scanned ``fingerprint``, with a ``reason``: new, unchecked or changed.

    The source is compared with the last *target* fingerprint, not the source fingerprint recorded at the time.
    If the source changed during a copy, the next sync therefore corrects it.
    """
    reason = """CASE WHEN curr_table_version IS NULL THEN 'new'
                     WHEN fingerprint IS NULL OR curr_fingerprint IS NULL THEN 'unchecked'
                     WHEN fingerprint <> curr_fingerprint THEN 'changed' END"""
    return tasks.selectExpr("*", f"{reason} AS reason").filter("reason IS NOT NULL")


def rebuild_tasks_from_scans(
    scans: DataFrame, latest_records: DataFrame, started_at: datetime
) -> DataFrame:
    """Rebuild the tasks of the sync that began at ``started_at`` from its recorded source measurements."""
    sources = get_measurements(scans, "source").withColumnRenamed(
        "last_commit_ts", "last_altered"
    )
    return assign_next_versions(as_requests(sources, started_at), latest_records)


def get_measurements(scans: DataFrame, side: str) -> DataFrame:
    """Return one row per object measured on the given ``side``: source or target."""
    return (
        scans.filter(F.col("side") == side)
        .select(*OBJECT, *_MEASUREMENT_COLUMNS)
        .distinct()
    )


def build_create_records(
    tasks: DataFrame,
    copies: DataFrame,
    join_keys: Sequence[str] = OBJECT,
    also: Sequence[str] = (),
) -> DataFrame:
    """Build a CREATE record, without a run id, for each task that matches a measured copy on ``join_keys``.

    The task columns listed in ``also`` and any non-measurement columns of ``copies`` are passed through.
    """
    extra_columns = [
        name
        for name in copies.columns
        if name not in (*join_keys, *_MEASUREMENT_COLUMNS)
    ]
    targets = copies.selectExpr(
        *join_keys,
        "fingerprint AS target_fingerprint",
        "last_commit_ts AS target_commit_ts",
        "bytes AS target_bytes",
        "row_count AS target_row_count",
        *extra_columns,
    )
    sources = tasks.selectExpr(
        *dict.fromkeys([*OBJECT, *join_keys]),
        "request_id",
        "request_ts",
        "curr_schema_name AS prev_schema_name",
        "curr_table_version AS prev_table_version",
        "next_schema_name AS curr_schema_name",
        "next_table_version AS curr_table_version",
        "fingerprint AS source_fingerprint",
        "last_altered AS source_commit_ts",
        "bytes AS source_bytes",
        "row_count AS source_row_count",
        "'CREATE' AS action",
        "fingerprint IS NOT NULL AS fingerprint_check",
        *also,
    )
    return sources.join(targets, list(join_keys))


def build_run_manifest(
    log: DataFrame, created: DataFrame, run_id: int, now: datetime
) -> DataFrame:
    """Build a new run's manifest: the ``created`` rows, plus the latest row of every other object as REFERENCE."""
    carried_columns = [
        name
        for name in log.columns
        if name not in (*OBJECT, "run_id", "action", "create_ts")
    ]
    existing_records = log.selectExpr(
        *OBJECT, *carried_columns, "'REFERENCE' AS action", "run_id"
    )
    new_records = created.selectExpr(
        *OBJECT, *carried_columns, "action", f"{run_id:d}L AS run_id"
    )
    return (
        latest_rows(
            existing_records.unionByName(new_records), "action", *carried_columns
        )
        .withColumns({"run_id": F.expr(f"{run_id:d}L"), "create_ts": instant(now)})
        .selectExpr(*log.columns)
    )


def logs_with_copies(log: DataFrame, created: DataFrame) -> DataFrame:
    """Filter the log to databases with a row in ``created``. A sync that copies nothing does not create a run."""
    return join_summary(
        log,
        created.select(*DATABASE_KEY).distinct(),
        DATABASE_KEY,
        "left_semi",
        spread_by=NAME_KEY,
    )
