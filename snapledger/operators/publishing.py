"""Plan view and grant changes for the published layer, and check that its views point to live snapshots."""

from pyspark.sql import DataFrame

from snapledger.functions.messages import published_run_id
from snapledger.functions.names import snapshot_name
from snapledger.functions.sql import aliased_exprs
from snapledger.operators.history import IS_LISTED
from snapledger.operators.runs import (
    get_manifest_rows,
    get_run_manifest,
    get_run_states,
)
from snapledger.operators.skew import max_by_key, join_lookup, join_summary
from snapledger.schemas import DATABASE_KEY, OBJECT, RUN_KEY
from snapledger.session import freeze


def build_manifest_views(manifest: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the views that publish a manifest, mapping each original object name to its snapshot."""
    return manifest.select(
        *OBJECT,
        "run_id",
        *aliased_exprs(namespace="curr_schema_name"),
        snapshot_name().alias("snapshot_name"),
        *aliased_exprs(bytes="target_bytes"),
        *extra_cols,
    )


def get_latest_intact_views(log: DataFrame) -> DataFrame:
    """The views of each database's newest intact run. Of an object listed twice, the higher version counts."""
    manifest = get_manifest_rows(
        log, get_run_states(log).filter("selector = 0").select(*RUN_KEY)
    )
    extra_cols = ["run_id", "curr_schema_name", "target_bytes"]
    return build_manifest_views(
        max_by_key(manifest, OBJECT, ["curr_table_version"], extra_cols)
    )


def plan_view_changes(views: DataFrame, published: DataFrame) -> DataFrame:
    """Return the ``operation`` that publishing ``views`` applies to each name: create, replace, remove or keep.

    Any schema with a new view is fully replaced; other schemas are left unchanged. The non-key columns of
    ``views`` are null for names that are removed or kept.
    """
    schema_key = [*DATABASE_KEY, "table_schema"]
    all_views = views.selectExpr("*", "true AS wanted").join(
        published.selectExpr(*OBJECT, "true AS present"), list(OBJECT), "full"
    )
    return join_lookup(
        all_views,
        views.selectExpr(*schema_key, "true AS replaced").distinct(),
        schema_key,
    ).selectExpr(
        *OBJECT,
        """CASE WHEN wanted AND present THEN 'replace'
                WHEN wanted THEN 'create'
                WHEN replaced THEN 'remove'
                ELSE 'keep' END AS operation""",
        *(name for name in views.columns if name not in OBJECT),
    )


def merge_view_listing(views: DataFrame, published: DataFrame) -> DataFrame:
    """Return one target's listing after :func:`plan_view_changes`: new views plus existing ones in other schemas."""
    replaced_schemas = views.select("table_schema").distinct()
    return views.unionByName(
        join_lookup(published, replaced_schemas, ["table_schema"], "left_anti")
    )


def plan_grant_changes(published: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the privileges to ``grant`` and ``revoke`` so that consumers can read exactly the published views.

    Reading a view requires SELECT on the view and USAGE on its schema.
    """
    privileges = "inline(array(struct('SELECT', table_name AS name), struct('USAGE', NULL AS name)))"
    required_grants = published.selectExpr(
        *DATABASE_KEY,
        "table_schema",
        f"{privileges} AS (privilege, table_name)",
        "true AS needed",
    )
    current_grants = grants.filter("privilege IN ('SELECT', 'USAGE')").selectExpr(
        *OBJECT, "privilege", "false AS needed"
    )
    return (
        required_grants.unionByName(current_grants)
        .groupBy(*DATABASE_KEY, "privilege", "table_schema", "table_name")
        .agg(
            *aliased_exprs(
                operation="CASE WHEN bool_and(needed) THEN 'grant' WHEN NOT bool_or(needed) THEN 'revoke' END"
            )
        )
        .filter("operation IS NOT NULL")
    )


def check_published_run_health(calls: DataFrame, log: DataFrame) -> DataFrame:
    """Report the run published by each database's latest refresh, its lag in runs and its dangling view count."""
    refreshes = (
        calls.filter("method = 'REFRESH' AND status = 'END'")
        .withColumn("published_run_id", published_run_id())
        .filter("published_run_id IS NOT NULL")
    )
    latest = max_by_key(
        refreshes, DATABASE_KEY, ["create_ts", "log_id"], ["published_run_id"]
    )
    published = freeze(
        latest.selectExpr(
            *DATABASE_KEY, "create_ts AS published_ts", "published_run_id"
        )
    )
    lag = (
        join_summary(
            log.filter(IS_LISTED).select(*RUN_KEY).distinct(),
            published,
            DATABASE_KEY,
            "inner",
            spread_by=["run_id"],
        )
        .groupBy(*DATABASE_KEY)
        .agg(*aliased_exprs(runs_behind="count_if(run_id > published_run_id)"))
    )
    view_counts = (
        get_run_manifest(
            log, published.selectExpr(*DATABASE_KEY, "published_run_id AS run_id")
        )
        .groupBy(*DATABASE_KEY)
        .agg(
            *aliased_exprs(
                view_count="count(*)", dangling_views="count_if(NOT available)"
            )
        )
    )
    health = published.join(lag, list(DATABASE_KEY), "left").join(
        view_counts, list(DATABASE_KEY), "left"
    )
    return health.fillna(0, ["runs_behind", "view_count", "dangling_views"])
