"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from snapledger.functions.sql import aliased_exprs
from snapledger.operators.skew import join_lookup
from snapledger.session import freeze


def with_components(
    df: DataFrame,
    node_column: str,
    edges: DataFrame,
    try_finish: Callable[[DataFrame], DataFrame | None] | None = None,
) -> DataFrame:
    """Add ``component``: the representative node for ``node_column`` in the graph of ``edges`` (``a``, ``b``).

    Two rows share a component if and only if a path connects their nodes; isolated nodes represent themselves.
    In each iteration, every node picks the neighbour with the lowest hash and merges into that neighbour's pick.
    This shrinks any graph by a constant factor, so chains need O(log n) iterations and stars only one.

    Args:
        try_finish: Called with the remaining edges after each iteration. It can stop the loop early by returning
            the final component ``leader`` for every node ``a``.
    """
    edges = freeze(_simplify_edges(edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = _select_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        reversed_edges = join_lookup(edges, leaders, ["a"]).selectExpr(
            "b AS a", "leader AS b"
        )
        edges = freeze(
            _simplify_edges(
                join_lookup(reversed_edges, leaders, ["a"]).selectExpr(
                    "b AS a", "leader AS b"
                )
            )
        )
        if (
            try_finish is not None
            and (remaining_leaders := try_finish(edges)) is not None
        ):
            leader_mappings.append(remaining_leaders)
            break

    labelled = df.selectExpr("*", f"{node_column} AS component")
    if not leader_mappings:
        return labelled
    final_leaders = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        final_leaders = _replace_with_leaders(leaders, "leader", final_leaders)
    return _replace_with_leaders(labelled, "component", final_leaders)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_neighbours = edges.groupBy("a").agg(
        *aliased_exprs(b=f"min_by(b, xxhash64({seed}, b))")
    )
    leaders = min_hash_neighbours.selectExpr(
        "a", f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader"
    )
    return _replace_with_leaders(leaders, "leader", leaders)


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined = join_lookup(
        df, leaders.selectExpr(f"a AS {column}", "leader AS _leader"), [column]
    )
    return joined.selectExpr(
        *(
            f"coalesce(_leader, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )
