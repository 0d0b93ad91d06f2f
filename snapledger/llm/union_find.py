"""Single-task union-find that finishes connected components once distributed contraction has shrunk the graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.llm.runtime import prepare_workers

# Edge limit for a single task (16 MB). Contracting the last edges takes as many passes as the first billions.
FINISHED_EDGES = 1_000_000


def finish_remainder(edges: DataFrame) -> DataFrame | None:
    """Return the component root (``leader``) of each node ``a``, or ``None`` above ``FINISHED_EDGES`` edges."""
    if edges.count() > FINISHED_EDGES:
        return None
    prepare_workers(edges.sparkSession)
    return (
        edges.withColumn("remainder", F.lit(True))
        .groupBy("remainder")
        .applyInArrow(_find_roots, "a long, leader long")
    )


def _find_roots(edges: pa.Table) -> pa.Table:
    """Link each root to its smallest adjacent root and apply path compression until no edge connects two roots."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return pa.table({"a": nodes, "leader": nodes[parents]})
