"""Object and snapshot history queries over the object log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.names import snapshot_name
from snapledger.functions.sql import aliased_exprs
from snapledger.operators.ordered import GroupedRows, RunningAggregate, apply_per_group
from snapledger.operators.skew import max_by_key
from snapledger.schemas import OBJECT, SNAPSHOT

# Predicates for log rows that belong to a manifest, record a copy, or record a deletion.
IS_LISTED = "action IN ('CREATE', 'REFERENCE')"
IS_CREATED = "action = 'CREATE'"
IS_DROPPED = "action = 'DROP'"

# Predicate for snapshot summary rows whose snapshot should exist in the store.
IS_LIVE = "runs_listed > 0 AND NOT dropped"


def latest_rows(log: DataFrame, *columns: str) -> DataFrame:
    """Return the version, run id and ``columns`` of each object's latest log row, by version and then run id."""
    return max_by_key(log, OBJECT, ["curr_table_version", "run_id"], columns)


def latest_snapshots(log: DataFrame) -> DataFrame:
    """Return each object's current snapshot, with its location, fingerprint and size."""
    measurement_columns = ("target_fingerprint", "target_bytes", "target_row_count")
    return latest_rows(log, "action", "curr_schema_name", *measurement_columns).select(
        *OBJECT,
        "run_id",
        "action",
        "curr_schema_name",
        "curr_table_version",
        snapshot_name().alias("snapshot_name"),
        *measurement_columns,
    )


def object_history(log: DataFrame, prefix: str) -> DataFrame:
    """Return all log rows for objects whose name starts with ``prefix`` (literal, case-insensitive match)."""
    return log.filter(F.upper("table_name").startswith(F.upper(F.lit(prefix))))


def summarize_snapshots(log: DataFrame) -> DataFrame:
    """Return one row per snapshot: the runs that list it, its last listed size and whether it was dropped.

    All aggregates are order-independent, so ``log`` may be a streaming DataFrame.
    """
    return (
        log.filter(f"{IS_LISTED} OR {IS_DROPPED}")
        .selectExpr(
            *SNAPSHOT, "target_bytes", f"if({IS_LISTED}, run_id, NULL) AS listed_in"
        )
        .groupBy(*SNAPSHOT)
        .agg(
            *aliased_exprs(
                first_run_id="min(listed_in)",
                last_run_id="max(listed_in)",
                runs_listed="count(listed_in)",
                target_bytes="max_by(target_bytes, listed_in)",
                dropped="bool_or(listed_in IS NULL)",
            )
        )
    )


def validity_intervals(log: DataFrame) -> DataFrame:
    """Collapse the manifests into one row per version (SCD Type 2), with its validity interval and drop time."""
    versions = (
        log.groupBy(*OBJECT, "curr_table_version")
        .agg(
            *aliased_exprs(
                curr_schema_name=f"min_by(curr_schema_name, run_id) FILTER (WHERE {IS_LISTED})",
                valid_from=f"min(create_ts) FILTER (WHERE {IS_LISTED})",
                runs_listed=f"count_if({IS_LISTED})",
                dropped_ts=f"min(create_ts) FILTER (WHERE {IS_DROPPED})",
            )
        )
        .filter("runs_listed > 0")
    )

    def add_successor(object_groups: GroupedRows, df: DataFrame) -> DataFrame:
        successor = RunningAggregate("min", "struct(curr_table_version, valid_from)")
        return object_groups.after(df, ["curr_table_version"], successor=successor)

    return apply_per_group(versions, OBJECT, add_successor, sized_by=log).selectExpr(
        *OBJECT,
        "curr_table_version",
        "curr_schema_name",
        "valid_from",
        "successor.valid_from AS valid_to",
        "successor IS NULL AS is_current",
        "runs_listed",
        "dropped_ts",
    )
