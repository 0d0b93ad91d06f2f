"""Snapshot lineage: trace each snapshot back to its root ancestor."""

from pyspark.sql import DataFrame

from snapledger.operators.skew import min_by_key
from snapledger.schemas import OBJECT, SNAPSHOT
from snapledger.session import freeze

VERSIONS_PER_WINDOW = 1024


def snapshot_lineage(log: DataFrame) -> DataFrame:
    """Return each snapshot's oldest logged ancestor, its depth, and whether the lineage is complete.

    A snapshot's parent is almost always the preceding version, so a window first collapses each such contiguous
    *segment* into its first snapshot. The remaining links between segments are resolved by pointer jumping,
    which halves the longest chain in each iteration.
    """
    segments = freeze(_stretches(log))
    parents = segments.selectExpr(
        *OBJECT, "place AS parent", "start AS root", "steps + 1 AS further"
    )
    links = (
        segments.filter("steps = 0 AND parent IS NOT NULL")
        .select(*OBJECT, "start", "parent")
        .join(parents, [*OBJECT, "parent"])
        .drop("parent")
    )
    return (
        segments.join(_resolve_roots(links), [*OBJECT, "start"], "left")
        .selectExpr("*", "coalesce(root, start) AS oldest")
        .selectExpr(
            *OBJECT,
            "place.namespace AS curr_schema_name",
            "place.version AS curr_table_version",
            "oldest.namespace AS root_schema_name",
            "oldest.version AS root_version",
            "steps + coalesce(further, 0) AS depth",
            "oldest.is_first AS complete",
        )
    )


def _stretches(log: DataFrame) -> DataFrame:
    """Return each snapshot's location (``place``), ``parent``, segment ``start`` and segment offset (``steps``)."""
    version_window = f"OVER (PARTITION BY {', '.join(OBJECT)}, block ORDER BY place)"
    return (
        min_by_key(
            log, SNAPSHOT, ["run_id"], ["prev_schema_name", "prev_table_version"]
        )
        .selectExpr(
            *OBJECT,
            f"curr_table_version div {VERSIONS_PER_WINDOW} AS block",
            "struct(curr_table_version AS version, curr_schema_name AS namespace) AS place",
            """if(prev_table_version < curr_table_version,
                  struct(prev_table_version AS version, prev_schema_name AS namespace), NULL) AS parent""",
            "prev_table_version IS NULL AS is_first",
        )
        .selectExpr(
            "*",
            f"row_number() {version_window} AS position",
            f"parent = lag(place) {version_window} AS follows",
        )
        .selectExpr(
            "*",
            f"max(if(follows, NULL, struct(position, place, is_first))) {version_window} AS head",
        )
        .selectExpr(
            *OBJECT,
            "place",
            "parent",
            "struct(head.place.version, head.place.namespace, head.is_first) AS start",
            "position - head.position AS steps",
        )
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each segment ``start`` to its oldest ``root`` by pointer jumping until no link changes."""
    links = freeze(links.selectExpr("*", "true AS moved"))
    while not links.filter("moved").isEmpty():
        next_hops = links.selectExpr(
            *OBJECT, "start AS root", "root AS next_root", "further AS next_further"
        )
        links = freeze(
            links.join(next_hops, [*OBJECT, "root"], "left").selectExpr(
                *OBJECT,
                "start",
                "coalesce(next_root, root) AS root",
                "further + coalesce(next_further, 0) AS further",
                "next_root IS NOT NULL AS moved",
            )
        )
    return links.drop("moved")
