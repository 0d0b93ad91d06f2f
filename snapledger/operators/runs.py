"""Rank runs, determine which are still readable, and look up or compare their manifests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.names import snapshot_name
from snapledger.functions.sql import aliased_exprs
from snapledger.functions.times import NO_HISTORY_TIMESTAMP, instant
from snapledger.operators.history import IS_CREATED, IS_DROPPED, IS_LISTED
from snapledger.operators.ordered import GroupedRows, RunningAggregate, apply_per_group
from snapledger.operators.skew import join_summary
from snapledger.schemas import DATABASE_KEY, NAME_KEY, OBJECT, RUN_KEY, SNAPSHOT
from snapledger.session import freeze, is_small


def rank_runs(log: DataFrame) -> DataFrame:
    """Return every run with its ``age``: 0 for a database's latest run, 1 for the previous one, and so on."""
    return _with_age(log.filter(IS_LISTED).select(*RUN_KEY).distinct())


def get_retained_runs(log: DataFrame, keep_runs: int) -> DataFrame:
    """Return each database's latest ``keep_runs`` runs. Run IDs with only DROP records do not count as runs."""
    if keep_runs < 1:
        raise ValueError("at least one run must be kept")
    return rank_runs(log).filter(f"age < {keep_runs:d}")


def get_latest_runs(log: DataFrame, before: datetime | None = None) -> DataFrame:
    """Return each database's highest run ID, optionally among runs recorded strictly ``before`` a timestamp."""
    manifest_rows = log.filter(IS_LISTED)
    if before is not None:
        manifest_rows = manifest_rows.filter(F.col("create_ts") < instant(before))
    return manifest_rows.groupBy(*DATABASE_KEY).agg(
        *aliased_exprs(run_id="max(run_id)")
    )


def get_manifest_rows(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the manifest rows of ``runs``, including any extra columns from ``runs``."""
    return join_summary(log.filter(IS_LISTED), runs, RUN_KEY, "inner")


def get_run_manifest(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the manifest rows of ``runs`` with each ``snapshot_name`` and whether it is still ``available``."""
    return _with_availability(get_manifest_rows(log, runs), log).withColumn(
        "snapshot_name", snapshot_name()
    )


def get_run_states(log: DataFrame) -> DataFrame:
    """Return every run with an ``intact`` flag (no dropped snapshots) and, if intact, its relative ``selector``."""
    states = (
        _with_availability(log.filter(IS_LISTED), log)
        .groupBy(*RUN_KEY)
        .agg(*aliased_exprs(intact="bool_and(available)"))
    )
    return _with_age(states, counted="intact").selectExpr(
        *RUN_KEY, "intact", "if(intact, -age, NULL) AS selector"
    )


def get_intact_runs(log: DataFrame) -> DataFrame:
    """Return the runs that can still be published, with their selector and commit time range.

    The range covers only snapshots committed after the database's latest dropped snapshot, and is null if the
    run has none.
    """
    latest_dropped = (
        log.filter(IS_DROPPED)
        .groupBy(*DATABASE_KEY)
        .agg(*aliased_exprs(dropped_until="max(target_commit_ts)"))
    )
    manifest_rows = join_summary(
        _with_availability(log.filter(IS_LISTED), log),
        latest_dropped,
        DATABASE_KEY,
        spread_by=NAME_KEY,
    )
    is_recent = F.col("target_commit_ts") > F.coalesce(
        "dropped_until", instant(NO_HISTORY_TIMESTAMP)
    )
    intact_runs = (
        manifest_rows.withColumn(
            "commit_ts", F.when(is_recent, F.col("target_commit_ts"))
        )
        .groupBy(*RUN_KEY)
        .agg(
            *aliased_exprs(
                intact="bool_and(available)",
                begin_ts="min(commit_ts)",
                end_ts="max(commit_ts)",
            )
        )
        .filter("intact")
    )
    return _with_age(intact_runs).selectExpr(
        *RUN_KEY, "-age AS selector", "begin_ts", "end_ts"
    )


def resolve_run(log: DataFrame, selectors: DataFrame) -> DataFrame:
    """Resolve each (``db_name``, ``selector``) to a ``run_id`` and a ``status``: ok, compacted or not_found.

    A positive selector is a run ID. 0 selects the latest intact run, -1 the previous intact run, and so on.
    """
    selector_expr = "explode(array(selector, if(run_id > 0, run_id, NULL))) AS selector"
    run_lookup = get_run_states(log).selectExpr(*RUN_KEY, "intact", selector_expr)
    return selectors.join(run_lookup, [*DATABASE_KEY, "selector"], "left").selectExpr(
        *DATABASE_KEY,
        "selector",
        "run_id",
        "CASE WHEN intact THEN 'ok' WHEN NOT intact THEN 'compacted' ELSE 'not_found' END AS status",
    )


def run_summary(log: DataFrame, keep_runs: int) -> DataFrame:
    """Summarize what each run copied and reused, and whether it is among the ``keep_runs`` retained runs."""
    totals = (
        log.filter(IS_LISTED)
        .groupBy(*RUN_KEY)
        .agg(
            *aliased_exprs(
                objects_copied=f"count_if({IS_CREATED})",
                objects_referenced=f"count_if(NOT {IS_CREATED})",
                bytes_copied=f"coalesce(sum(if({IS_CREATED}, target_bytes, 0)), 0)",
                bytes_reused=f"coalesce(sum(if({IS_CREATED}, 0, target_bytes)), 0)",
                schemas_covered="count(DISTINCT table_schema)",
                first_commit_ts=f"min(if({IS_CREATED}, target_commit_ts, NULL))",
                last_commit_ts=f"max(if({IS_CREATED}, target_commit_ts, NULL))",
            )
        )
    )
    return _with_age(totals).selectExpr(
        *totals.columns, f"age < {keep_runs:d} AS retained"
    )


def diff_runs(log: DataFrame, runs_back: int) -> DataFrame:
    """Preview a rollback: return objects that differ between the latest run and the one ``runs_back`` runs earlier.

    If a database has too few runs, its oldest run is used for the comparison.
    """
    compared_runs = (
        get_retained_runs(log, runs_back + 1)
        .groupBy(*DATABASE_KEY)
        .agg(*aliased_exprs(old_run_id="min(run_id)", new_run_id="max(run_id)"))
        .filter("old_run_id < new_run_id")
        .selectExpr("*", "explode(array(old_run_id, new_run_id)) AS run_id")
    )
    old_version, new_version = (
        f"if(run_id = {side}_run_id, curr_table_version, NULL)"
        for side in ("old", "new")
    )
    return (
        get_manifest_rows(log, compared_runs)
        .groupBy(*OBJECT, "old_run_id", "new_run_id")
        .agg(
            *aliased_exprs(
                old_version=f"max({old_version})",
                new_version=f"max({new_version})",
                old_rows=f"max_by(target_row_count, {old_version})",
                new_rows=f"max_by(target_row_count, {new_version})",
            )
        )
        .filter("old_version IS DISTINCT FROM new_version")
        .selectExpr(
            *OBJECT,
            "old_run_id",
            "new_run_id",
            """CASE WHEN old_version IS NULL THEN 'added'
                    WHEN new_version IS NULL THEN 'removed'
                    ELSE 'changed' END AS difference""",
            "old_version",
            "new_version",
            "coalesce(new_rows, 0) - coalesce(old_rows, 0) AS row_change",
        )
    )


def _with_age(runs: DataFrame, counted: str = "true") -> DataFrame:
    """Add ``age``: the number of newer runs in the database that satisfy ``counted``. Expects one row per run."""

    def count_newer_runs(groups: GroupedRows, df: DataFrame) -> DataFrame:
        ranked = groups.after(
            df, ["run_id"], newer=RunningAggregate("sum", f"int({counted})")
        )
        return ranked.selectExpr(*runs.columns, "int(coalesce(newer, 0)) AS age")

    if is_small(runs):
        return count_newer_runs(GroupedRows(DATABASE_KEY, sliced=False), runs)
    return apply_per_group(freeze(runs), DATABASE_KEY, count_newer_runs)


def _with_availability(df: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``available``, which is false for dropped snapshots.

    Join skew is bounded: a snapshot is listed at most once per run, so no key has more rows than there are runs.
    """
    dropped = (
        log.filter(IS_DROPPED)
        .select(*SNAPSHOT)
        .distinct()
        .selectExpr("*", "false AS available")
    )
    return df.join(dropped, list(SNAPSHOT), "left").withColumn(
        "available", F.expr("coalesce(available, true)")
    )
