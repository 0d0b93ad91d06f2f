"""Capacity reports: storage usage, redundant copies and replication deltas."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs
from snapledger.functions.times import instant, local_date
from snapledger.operators.history import IS_CREATED, IS_DROPPED, IS_LISTED
from snapledger.operators.ordered import GroupedRows, RunningAggregate, apply_per_group
from snapledger.schemas import DATABASE_KEY, OBJECT, SNAPSHOT

# The relative rank error of approx_percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def storage_timeline(log: DataFrame) -> DataFrame:
    """Return bytes added and removed per database and log date, with running totals of snapshots and bytes."""
    dated_log = log.withColumn("log_date", local_date("create_ts"))
    storage_events = (
        dated_log.groupBy(*SNAPSHOT)
        .agg(
            *aliased_exprs(
                size=f"coalesce(min_by(target_bytes, run_id) FILTER (WHERE {IS_LISTED}), 0)",
                added_on=f"min_by(log_date, run_id) FILTER (WHERE {IS_LISTED})",
                removed_on=f"min(log_date) FILTER (WHERE {IS_DROPPED})",
            )
        )
        .filter("added_on IS NOT NULL")
        .selectExpr(
            *DATABASE_KEY,
            "size",
            "stack(2, added_on, 1, removed_on, -1) AS (log_date, step)",
        )
        .filter("log_date IS NOT NULL")
    )
    cumulative_window = "OVER (PARTITION BY db_name ORDER BY log_date)"
    return (
        storage_events.unionByName(
            dated_log.selectExpr(*DATABASE_KEY, "0L AS size", "log_date", "0 AS step")
        )
        .groupBy(*DATABASE_KEY, "log_date")
        .agg(
            *aliased_exprs(
                bytes_added="sum(if(step > 0, size, 0))",
                bytes_removed="sum(if(step < 0, size, 0))",
                net="sum(step)",
            )
        )
        .selectExpr(
            *DATABASE_KEY,
            "log_date",
            "bytes_added",
            "bytes_removed",
            f"sum(net) {cumulative_window} AS snapshots_held",
            f"sum(bytes_added - bytes_removed) {cumulative_window} AS bytes_held",
        )
    )


def replication_delta(log: DataFrame, replicated_at: datetime) -> DataFrame:
    """Return the snapshots to ``ship`` to or ``remove`` from a replica that has the log before ``replicated_at``."""
    return (
        log.withColumn("replicated", F.col("create_ts") < instant(replicated_at))
        .groupBy(*SNAPSHOT)
        .agg(
            *aliased_exprs(
                held=f"bool_or(replicated AND {IS_LISTED}) AND NOT bool_or(replicated AND {IS_DROPPED})",
                wanted=f"bool_or({IS_LISTED}) AND NOT bool_or({IS_DROPPED})",
                bytes="max(target_bytes)",
            )
        )
        .filter("held <> wanted")
        .selectExpr(*SNAPSHOT, "if(wanted, 'ship', 'remove') AS operation", "bytes")
    )


def redundant_copies(log: DataFrame) -> DataFrame:
    """Return copies that duplicate an earlier version's content, along with the most recent matching version.

    Two copies match by fingerprint if both have one, and otherwise by source commit time and row count. Each
    match key uses running aggregates over earlier versions, which avoids a pairwise self-join.
    """
    match_template = "struct(curr_table_version AS version, run_id, '{}' AS evidence)"
    has_metadata = "source_commit_ts IS NOT NULL AND target_row_count IS NOT NULL"
    by_fingerprint = match_template.format("by_fingerprint")
    by_metadata = match_template.format("by_metadata")

    def add_previous_matches(
        object_groups: GroupedRows, copies: DataFrame
    ) -> DataFrame:
        fingerprint_groups = replace(
            object_groups, keys=[*OBJECT, "target_fingerprint"]
        )
        metadata_groups = replace(
            object_groups, keys=[*OBJECT, "source_commit_ts", "target_row_count"]
        )
        fingerprint_match = RunningAggregate(
            "max", f"if(target_fingerprint IS NOT NULL, {by_fingerprint}, NULL)"
        )
        return metadata_groups.below(
            fingerprint_groups.below(
                copies, "curr_table_version", twin=fingerprint_match
            ),
            "curr_table_version",
            alike=RunningAggregate("max", f"if({has_metadata}, {by_metadata}, NULL)"),
            unchecked_alike=RunningAggregate(
                "max",
                f"if({has_metadata} AND target_fingerprint IS NULL, {by_metadata}, NULL)",
            ),
        )

    match_columns = ("target_fingerprint", "source_commit_ts", "target_row_count")
    created = log.filter(IS_CREATED).select(
        *OBJECT, "run_id", "curr_table_version", "target_bytes", *match_columns
    )
    return (
        apply_per_group(created, OBJECT, add_previous_matches)
        .selectExpr(
            "*",
            "if(target_fingerprint IS NULL, alike, greatest(twin, unchecked_alike)) AS match",
        )
        .filter("match IS NOT NULL")
        .selectExpr(
            *OBJECT,
            "run_id",
            "curr_table_version",
            "match.version AS matched_version",
            "match.evidence",
            "if(match.version + 1 = curr_table_version, 'repeat', 'return') AS kind",
            "target_bytes",
        )
    )


def size_percentiles(log: DataFrame) -> DataFrame:
    """Return approximate p50, p90 and p99 copy sizes per UTC day and across ``all`` days."""
    return (
        log.filter(f"{IS_CREATED} AND target_bytes IS NOT NULL")
        .withColumn("day", local_date("create_ts"))
        .selectExpr("target_bytes", "explode(array(string(day), 'all')) AS period")
        .groupBy("period")
        .agg(
            *aliased_exprs(
                copy_count="count(*)",
                max_bytes="max(target_bytes)",
                sizes=f"approx_percentile(target_bytes, array(0.5D, 0.9D, 0.99D), {_PERCENTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "period",
            "copy_count",
            "max_bytes",
            "sizes[0] AS p50_bytes",
            "sizes[1] AS p90_bytes",
            "sizes[2] AS p99_bytes",
        )
    )
