"""Snapshot retention: find expired snapshots and compute how deleting them affects the log and the store."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.hashing import request_id
from snapledger.functions.sql import aliased_exprs
from snapledger.functions.times import instant
from snapledger.operators.history import IS_CREATED, IS_LIVE, summarize_snapshots
from snapledger.operators.runs import rank_runs, get_retained_runs
from snapledger.operators.skew import max_by_key, join_summary
from snapledger.schemas import DATABASE_KEY, RUN_KEY, SNAPSHOT


def find_expired_snapshots(log: DataFrame, keep_runs: int) -> DataFrame:
    """Return the live snapshots not referenced by any of a database's latest ``keep_runs`` runs.

    Snapshots never expire by age alone: an unchanged object keeps its first copy indefinitely.
    """
    retained = get_retained_runs(log, keep_runs).selectExpr(
        *DATABASE_KEY, "run_id AS last_run_id"
    )
    expired = join_summary(
        summarize_snapshots(log).filter(IS_LIVE),
        retained,
        [*DATABASE_KEY, "last_run_id"],
        "left_anti",
    )
    return expired.selectExpr(*SNAPSHOT, "last_run_id", "runs_listed", "target_bytes")


def build_drop_records(
    log: DataFrame, expired: DataFrame, run_id: int, now: datetime
) -> DataFrame:
    """Build a DROP record for each ``expired`` snapshot from its latest CREATE record, if it has one."""
    create_records = log.filter(IS_CREATED).join(expired, list(SNAPSHOT), "left_semi")
    overrides = {
        "request_id": request_id("run_id"),
        "request_ts": instant(now),
        "run_id": F.expr(f"{run_id:d}L"),
        "action": F.lit("DROP"),
        "create_ts": instant(now),
        "fingerprint_check": F.expr("CAST(NULL AS boolean)"),
    }
    return (
        max_by_key(create_records, SNAPSHOT, ["run_id"], log.columns)
        .withColumns(overrides)
        .selectExpr(*log.columns)
    )


def find_empty_namespaces(log: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``existing`` namespaces (``db_name``, ``schema_name``) that once had snapshots but have none left."""
    empty_namespaces = (
        summarize_snapshots(log)
        .groupBy(*DATABASE_KEY, *aliased_exprs(schema_name="curr_schema_name"))
        .agg(
            *aliased_exprs(
                used="max(runs_listed) > 0",
                live=f"bool_or({IS_LIVE})",
                dropped_snapshots="count_if(dropped)",
            )
        )
        .filter("used AND NOT live")
        .drop("used", "live")
    )
    return empty_namespaces.join(existing, [*DATABASE_KEY, "schema_name"])


def with_orphan_table_count(
    namespaces: DataFrame, stored_tables: DataFrame
) -> DataFrame:
    """Add ``stray_tables``: the number of ``stored_tables`` that dropping the namespace would delete."""
    table_counts = stored_tables.groupBy(
        *DATABASE_KEY, *aliased_exprs(schema_name="table_schema")
    ).agg(*aliased_exprs(stray_tables="count(*)"))
    return namespaces.join(table_counts, [*DATABASE_KEY, "schema_name"], "left").fillna(
        {"stray_tables": 0}
    )


def compute_retention_tradeoff(log: DataFrame, max_keep_runs: int) -> DataFrame:
    """Compute the snapshots and bytes each database would keep and free when retaining 1 to ``max_keep_runs`` runs.

    A snapshot is retained if and only if the last run that references it is, so snapshots are pre-aggregated by
    run and only those totals are exploded per retention setting.
    """
    totals_by_last_run = (
        summarize_snapshots(log)
        .filter(IS_LIVE)
        .groupBy(*DATABASE_KEY, *aliased_exprs(run_id="last_run_id"))
        .agg(*aliased_exprs(snapshots="count(*)", bytes="sum(target_bytes)"))
    )
    return (
        rank_runs(log)
        .join(totals_by_last_run, list(RUN_KEY), "left")
        .fillna({"snapshots": 0, "bytes": 0})
        .selectExpr("*", f"explode(sequence(1, {max_keep_runs:d})) AS keep_runs")
        .groupBy(*DATABASE_KEY, "keep_runs")
        .agg(
            *aliased_exprs(
                kept_snapshots="sum(if(age < keep_runs, snapshots, 0))",
                kept_bytes="sum(if(age < keep_runs, bytes, 0))",
                freed_snapshots="sum(if(age < keep_runs, 0, snapshots))",
                freed_bytes="sum(if(age < keep_runs, 0, bytes))",
            )
        )
    )
