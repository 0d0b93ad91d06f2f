"""Test connected components, set similarity clustering and lineage against brute-force results."""

from collections.abc import Hashable, Iterable
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from snapledger.operators import similarity
from snapledger.operators.components import with_components
from snapledger.operators.lineage import snapshot_lineage
from snapledger.operators.similarity import cluster_similar_sets
from snapledger.schemas import OBJECT_LOG_SCHEMA
from snapledger.session import create_small_df
from tests.builders import create_dataframe
from tests.compare import rows


def brute_force_groups(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def groups(node_labels: list[tuple]) -> set[frozenset]:
    return {
        frozenset(node for node, node_label in node_labels if node_label == label)
        for _, label in node_labels
    }


def test_connected_components_handle_chains_hubs_loops_and_isolated_nodes(spark):
    rng = Random(2)
    edges = [
        *pairwise(range(300)),
        *((300, spoke) for spoke in range(300, 400)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)),
    ]
    components_df = with_components(
        spark.range(600), "id", create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert groups(rows(components_df)) == brute_force_groups(range(600), edges)


@pytest.mark.parametrize(
    ("threshold", "block_size", "small_set_subsets"),
    [(Fraction(4, 5), 64, 1200), (Fraction(4, 5), 2, 1), (Fraction(3, 5), 3, 1200)],
)
def test_jaccard_clustering_matches_brute_force(
    spark, monkeypatch, threshold, block_size, small_set_subsets
):
    monkeypatch.setattr(
        "snapledger.operators.similarity.SMALL_SET_SUBSETS", small_set_subsets
    )
    monkeypatch.setattr("snapledger.operators.similarity.BLOCK_SIZE", block_size)
    rng, scoped_sets = Random(block_size), set()
    for size, universe_size in [
        (1, 9),
        (4, 14),
        (5, 14),
        (9, 30),
        (17, 40),
        (60, 500),
        (200, 900),
    ] * 4:
        base_members = rng.sample(range(universe_size), size)
        for _ in range(6):
            subset = rng.sample(base_members, size - rng.randint(0, size // 5))
            scoped_sets.add(
                (
                    rng.choice("xxy"),
                    frozenset(
                        subset
                        + rng.sample(range(universe_size), rng.randint(0, size // 4))
                    ),
                )
            )
    sets = sorted(scoped_sets, key=lambda entry: (entry[0], sorted(entry[1])))
    edges = [
        (i, j)
        for (i, (scope, a)), (j, (other_scope, b)) in combinations(enumerate(sets), 2)
        if scope == other_scope and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    input_rows = [
        (set_id, scope, sorted(members)) for set_id, (scope, members) in enumerate(sets)
    ]
    clusters_df = cluster_similar_sets(
        create_small_df(
            spark, input_rows, "id int, scope string, members array<bigint>"
        ),
        ["scope"],
        threshold,
    )
    assert len(edges) > 30
    assert groups(rows(clusters_df, "id", "component")) == brute_force_groups(
        range(len(sets)), edges
    )


def test_dense_small_sets_cluster_without_false_positive_candidates(spark, monkeypatch):
    rng = Random(3)
    original_confirmed = similarity._confirmed
    false_positive_counts = []

    def confirm_and_count(candidates_df, *args):
        false_positive_counts.append(
            candidates_df.count()
            - (edges_df := original_confirmed(candidates_df, *args)).count()
        )
        return edges_df

    monkeypatch.setattr(similarity, "_confirmed", confirm_and_count)
    sets = list(
        {frozenset(rng.sample(range(20), rng.randint(3, 13))) for _ in range(1200)}
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    sets_df = create_small_df(
        spark, list(enumerate(map(sorted, sets))), "id int, members array<bigint>"
    )
    node_labels = rows(
        cluster_similar_sets(sets_df, [], Fraction(4, 5)), "id", "component"
    )
    assert (groups(node_labels), false_positive_counts) == (
        brute_force_groups(range(len(sets)), edges),
        [0],
    )


@pytest.mark.parametrize("stride", [1, 2], ids=["one chain", "two interleaved chains"])
def test_lineage_has_no_depth_limit(spark, stride):
    versions = range(1, 2500)
    log_rows = [
        {
            "curr_table_version": v,
            "prev_table_version": v - stride if v > 1 else None,
            "run_id": v,
        }
        for v in versions
    ]
    defaults = {
        "db_name": "D",
        "table_schema": "S",
        "table_name": "A",
        "curr_schema_name": "N",
        "prev_schema_name": "N",
    }
    lineage_df = snapshot_lineage(
        create_dataframe(spark, OBJECT_LOG_SCHEMA, log_rows, **defaults)
    )
    assert rows(
        lineage_df, "curr_table_version", "root_version", "depth", "complete"
    ) == [
        (v, (v - 1) % stride + 1, (v - 1) // stride, (v - 1) % stride == 0)
        for v in versions
    ]
