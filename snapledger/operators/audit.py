"""Audits that check the object log for consistency and reconcile it with the catalogs and grants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.names import (
    NAMESPACE_SUFFIX_PATTERN,
    VERSION_SUFFIX_PATTERN,
    snapshot_name,
)
from snapledger.functions.sql import aliased_exprs
from snapledger.functions.times import elapsed_seconds
from snapledger.operators.history import IS_CREATED, IS_DROPPED, IS_LISTED, latest_rows
from snapledger.operators.ordered import GroupedRows, RunningAggregate, apply_per_group
from snapledger.operators.runs import rank_runs
from snapledger.operators.skew import join_lookup, join_summary
from snapledger.schemas import (
    DATABASE_KEY,
    OBJECT,
    RUN_KEY,
    SNAPSHOT,
    SYSTEM_SCHEMA,
    VIEW,
)
from snapledger.session import freeze

_VIOLATION_COLUMNS = (
    "without_create",
    "created_twice",
    "listed_after_drop",
    "version_gaps",
    "manifest_faults",
)


def verify_copies(log: DataFrame) -> DataFrame:
    """Compare source and target row counts and fingerprints in each CREATE row to detect source changes mid-copy."""
    max_versions = log.groupBy(*OBJECT).agg(
        *aliased_exprs(highest_version="max(curr_table_version)")
    )
    return join_lookup(log.filter(IS_CREATED), max_versions, OBJECT).selectExpr(
        *OBJECT,
        "run_id",
        "curr_table_version",
        "target_row_count - source_row_count AS row_difference",
        """CASE WHEN target_row_count <> source_row_count THEN 'row_count_mismatch'
                WHEN source_fingerprint IS NULL OR target_fingerprint IS NULL THEN 'unchecked'
                WHEN source_fingerprint <> target_fingerprint THEN 'content_mismatch'
                ELSE 'ok' END AS status""",
        "curr_table_version < highest_version AS superseded",
    )


def trace_objects(catalog: DataFrame, grants: DataFrame) -> DataFrame:
    """Find the first pipeline stage that each object is missing from: source, snapshot, view or grant.

    Table names are compared in upper case, so that a search for a missing table is case-insensitive.
    """
    is_snapshot = F.col("table_schema").rlike(NAMESPACE_SUFFIX_PATTERN) & F.col(
        "table_name"
    ).rlike(VERSION_SUFFIX_PATTERN)
    snapshots = catalog.filter("layer = 'store'").filter(is_snapshot)
    source_name_exprs = {
        "table_schema": F.regexp_replace("table_schema", NAMESPACE_SUFFIX_PATTERN, ""),
        "table_name": F.regexp_replace("table_name", VERSION_SUFFIX_PATTERN, ""),
    }
    select_grants = grants.filter("privilege = 'SELECT' AND table_name IS NOT NULL")
    return (
        catalog.filter("layer IN ('source', 'published')")
        .unionByName(snapshots.withColumns(source_name_exprs))
        .select(*OBJECT, "layer")
        .unionByName(select_grants.selectExpr(*OBJECT, "'grant' AS layer"))
        .filter(f"table_schema <> '{SYSTEM_SCHEMA}'")
        .groupBy(
            *DATABASE_KEY,
            "table_schema",
            *aliased_exprs(upper_name="upper(table_name)"),
        )
        .agg(
            *aliased_exprs(
                in_source="bool_or(layer = 'source')",
                in_store="bool_or(layer = 'store')",
                in_published="bool_or(layer = 'published')",
                granted="bool_or(layer = 'grant')",
            )
        )
        .selectExpr(
            "*",
            """CASE WHEN NOT in_source THEN 'source'
                    WHEN NOT in_store THEN 'snapshot'
                    WHEN NOT in_published THEN 'view'
                    WHEN NOT granted THEN 'grant'
                    ELSE 'none' END AS first_missing""",
        )
    )


def reconcile_store(stored_tables: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile ``stored_tables`` with the log, classifying each table as ok, altered, missing, undeleted or orphan."""
    expected = log.groupBy(
        *DATABASE_KEY,
        *aliased_exprs(namespace="curr_schema_name"),
        snapshot_name().alias("stored_name"),
    ).agg(
        *aliased_exprs(
            listed=f"bool_or({IS_LISTED})",
            dropped=f"bool_or({IS_DROPPED})",
            logged_rows="max(target_row_count)",
        )
    )
    actual = stored_tables.selectExpr(
        *DATABASE_KEY,
        "table_schema AS namespace",
        "table_name AS stored_name",
        "true AS present",
        "row_count AS stored_rows",
        "bytes AS stored_bytes",
    )
    join_keys = [*DATABASE_KEY, "namespace", "stored_name"]
    return (
        expected.join(actual, join_keys, "full")
        .filter("present OR (listed AND NOT dropped)")
        .selectExpr(
            *join_keys,
            """CASE WHEN present IS NULL THEN 'missing'
                    WHEN dropped THEN 'undeleted'
                    WHEN listed IS NOT TRUE THEN 'orphan'
                    WHEN logged_rows <> stored_rows THEN 'altered'
                    ELSE 'ok' END AS status""",
            "logged_rows",
            "stored_rows",
            "stored_bytes",
        )
    )


def object_freshness(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each object by its latest copy as current, stale, never synced, deleted at source or unknown."""
    return (
        inventory.selectExpr(*OBJECT, "table_type", "last_altered", "true AS at_source")
        .join(latest_rows(log, "source_commit_ts"), list(OBJECT), "full")
        .selectExpr(
            *OBJECT,
            "curr_table_version",
            "last_altered",
            "source_commit_ts",
            f"""CASE WHEN curr_table_version IS NULL THEN 'never_synced'
                     WHEN at_source IS NULL THEN 'deleted_at_source'
                     WHEN table_type = '{VIEW}' OR last_altered IS NULL OR source_commit_ts IS NULL THEN 'unknown'
                     WHEN last_altered > source_commit_ts THEN 'stale'
                     ELSE 'current' END AS status""",
        )
        .withColumn(
            "lag_seconds",
            F.when(
                F.col("status") == "stale",
                elapsed_seconds("source_commit_ts", "last_altered"),
            ),
        )
    )


def check_log_invariants(log: DataFrame) -> DataFrame:
    """Count violations, per database, of the invariants that rollback and compaction depend on.

    A snapshot must be created exactly once and never listed after it is dropped. An object's versions must be
    consecutive from 1, and once it is listed, every later manifest must have exactly one row for it.
    """
    snapshots = freeze(
        log.groupBy(*SNAPSHOT).agg(
            *aliased_exprs(
                creations=f"count_if({IS_CREATED})",
                listings=f"count_if({IS_LISTED})",
                first_listed=f"min(run_id) FILTER (WHERE {IS_LISTED})",
                last_listed=f"max(run_id) FILTER (WHERE {IS_LISTED})",
                dropped_in=f"min(run_id) FILTER (WHERE {IS_DROPPED})",
            )
        )
    )
    return (
        _count_object_violations(snapshots, log)
        .unionByName(
            _find_listings_after_drop(snapshots, log), allowMissingColumns=True
        )
        .unionByName(_find_duplicate_listings(snapshots, log), allowMissingColumns=True)
        .groupBy(*DATABASE_KEY)
        .agg(
            *aliased_exprs(
                **{
                    violation: f"coalesce(sum({violation}), 0)"
                    for violation in _VIOLATION_COLUMNS
                }
            )
        )
        .selectExpr("*", f"greatest({', '.join(_VIOLATION_COLUMNS)}) = 0 AS healthy")
    )


def _count_object_violations(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """Count invariant violations per object.

    Missing listings are computed as the number of runs since the object was first listed minus its listing count,
    which avoids generating every object-run pair.
    """
    has_consecutive_versions = "min(curr_table_version) = 1 AND max(curr_table_version) = count(DISTINCT curr_table_version)"
    object_stats = snapshots.groupBy(*OBJECT).agg(
        *aliased_exprs(
            without_create="count_if(creations = 0 AND (listings > 0 OR dropped_in IS NOT NULL))",
            created_twice="count_if(creations > 1)",
            version_gaps=f"int(NOT ({has_consecutive_versions}))",
            run_id="min(first_listed)",
            listings="sum(listings)",
        )
    )
    return join_lookup(object_stats, rank_runs(log), RUN_KEY).selectExpr(
        *DATABASE_KEY,
        "without_create",
        "created_twice",
        "version_gaps",
        "age + 1 - listings AS manifest_faults",
    )


def _find_duplicate_listings(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """Find runs that list the same object more than once.

    Listing an object n times counts as n violations: one for the duplication, plus the n - 1 missing listings it masks.
    Only objects whose snapshots have overlapping listing intervals need to be checked.
    """

    def add_listed_until(grouped: GroupedRows, df: DataFrame) -> DataFrame:
        return grouped.before(
            df, ["first_listed"], listed_until=RunningAggregate("max", "last_listed")
        )

    intervals = apply_per_group(
        snapshots.select(*OBJECT, "first_listed", "last_listed"),
        OBJECT,
        add_listed_until,
    )
    candidates = (
        intervals.filter("first_listed <= listed_until").select(*OBJECT).distinct()
    )
    candidate_listings = join_summary(
        log.filter(IS_LISTED), candidates, OBJECT, "left_semi"
    )
    listing_counts = candidate_listings.groupBy(*OBJECT, "run_id").agg(
        *aliased_exprs(manifest_faults="count(*)")
    )
    return listing_counts.filter("manifest_faults > 1").select(
        *DATABASE_KEY, "manifest_faults"
    )


def _find_listings_after_drop(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    candidates = snapshots.filter("last_listed > dropped_in").select(
        *SNAPSHOT, "dropped_in"
    )
    violations = join_summary(
        log.filter(IS_LISTED), candidates, SNAPSHOT, "inner"
    ).filter("run_id > dropped_in")
    return violations.selectExpr(*DATABASE_KEY, "1 AS listed_after_drop")
