"""Clustering of objects that change together, objects with identical content, and similar failures."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.messages import error_template
from snapledger.functions.sql import aliased_exprs, struct_sql
from snapledger.functions.times import elapsed_seconds
from snapledger.operators.calls import extract_failures
from snapledger.operators.components import with_components
from snapledger.operators.history import IS_CREATED
from snapledger.operators.similarity import cluster_similar_sets
from snapledger.operators.skew import join_lookup
from snapledger.schemas import DATABASE_KEY, OBJECT
from snapledger.session import freeze


def co_change_groups(
    log: DataFrame, min_changes: int = 3, min_similarity: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Group objects within a schema that were recopied in nearly the same runs, including transitive matches.

    Identical change patterns are deduplicated before the similarity comparison.
    """
    schema_keys = [*DATABASE_KEY, "table_schema"]
    objects = freeze(
        log.filter(f"{IS_CREATED} AND curr_table_version > 1")
        .groupBy(*OBJECT)
        .agg(*aliased_exprs(members="sort_array(collect_set(run_id))"))
        .filter(f"size(members) >= {min_changes:d}")
    )
    patterns = objects.groupBy(*schema_keys, "members").agg(
        *aliased_exprs(least_name="min(table_name)", objects="count(*)")
    )
    clustered = freeze(cluster_similar_sets(patterns, schema_keys, min_similarity))
    groups = clustered.groupBy("component").agg(
        *aliased_exprs(group_name="min(least_name)", group_size="sum(objects)")
    )
    pattern_groups = join_lookup(
        clustered, groups.filter("group_size > 1"), ["component"], "inner"
    )
    return objects.join(pattern_groups, [*schema_keys, "members"]).selectExpr(
        *OBJECT, "bigint(size(members)) AS change_count", "group_name", "group_size"
    )


def shared_content_groups(log: DataFrame) -> DataFrame:
    """Group objects across databases that ever had the same non-empty content, including transitive matches.

    Graph nodes are shared fingerprints rather than objects, so content shared by a million objects is a single
    node instead of a clique.
    """
    object_fingerprints = (
        log.filter("target_fingerprint IS NOT NULL AND target_row_count > 0")
        .selectExpr(*OBJECT, "target_fingerprint AS content")
        .distinct()
    )
    shared_fingerprints = (
        object_fingerprints.groupBy("content").count().filter("count > 1")
    )
    matches = freeze(
        join_lookup(object_fingerprints, shared_fingerprints, ["content"], "left_semi")
    )
    objects = matches.groupBy(*OBJECT).agg(*aliased_exprs(anchor="min(content)"))
    edges = join_lookup(matches, objects, OBJECT).selectExpr(
        "content AS a", "anchor AS b"
    )
    members = freeze(with_components(objects, "anchor", edges))
    groups = members.groupBy("component").agg(
        *aliased_exprs(
            least=f"min({struct_sql(OBJECT)})",
            group_size="count(*)",
            database_count="count(DISTINCT db_name)",
        )
    )
    return join_lookup(members, groups, ["component"]).selectExpr(
        *OBJECT,
        "least.db_name AS group_db",
        "least.table_schema AS group_schema",
        "least.table_name AS group_name",
        "group_size",
        "database_count",
    )


def failure_clusters(
    calls: DataFrame,
    min_similarity: Fraction = Fraction(3, 5),
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return one row per recurring failure cause, ignoring the names and numbers in its error messages.

    Messages are normalised to templates, which are merged if their word overlap reaches ``min_similarity``.
    ``cause`` is the cluster's most frequent template. ``is_new`` is true if the cluster first appeared within
    ``lookback`` of the latest log entry.
    """
    template_stats = freeze(
        extract_failures(calls)
        .withColumn(
            "template",
            F.coalesce(
                F.nullif(error_template(F.col("err_text")), F.lit("")), F.lit("<none>")
            ),
        )
        .groupBy("template", *DATABASE_KEY)
        .agg(
            *aliased_exprs(
                failures="count(*)",
                first_ts="min(create_ts)",
                latest="max(struct(create_ts, log_id, err_text))",
            )
        )
        .selectExpr("*", "sort_array(array_distinct(split(template, ' '))) AS members")
    )
    token_clusters = cluster_similar_sets(
        template_stats.select("members").distinct(), [], min_similarity
    )
    clustered = freeze(join_lookup(template_stats, token_clusters, ["members"]))
    causes = (
        clustered.groupBy("component", "template")
        .agg(*aliased_exprs(failures="sum(failures)"))
        .groupBy("component")
        .agg(
            *aliased_exprs(
                cause="min_by(template, struct(-failures, template))",
                template_count="count(*)",
            )
        )
    )
    cluster_stats = clustered.groupBy("component").agg(
        *aliased_exprs(
            failure_count="sum(failures)",
            database_count="count(DISTINCT db_name)",
            first_ts="min(first_ts)",
            last_ts="max(latest).create_ts",
            last_message="max(latest).err_text",
        )
    )
    return (
        causes.join(cluster_stats, "component")
        .withColumn("log_end", calls.agg(F.max("create_ts")).scalar())
        .withColumn(
            "is_new", elapsed_seconds("first_ts", "log_end") < lookback.total_seconds()
        )
        .drop("component", "log_end")
    )
