"""Tiled top-k vector search that scales to any number of queries and vectors by bounding the size of each tile.

The corpus is shuffled into shards once, and each shard's index is built once and written to shared storage. Each task
holds one block of queries with their running top-k results and scans the stored indexes one at a time. Shuffle size
therefore scales with the number of vectors, even though every query is searched against every shard.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapledger.llm.frames import column, spool_folder
from snapledger.llm.runtime import resolve_file_system, prepare_workers

_MAX_TASKS = 1 << 17
# Target number of tasks per core. Shards are split into only as many groups as needed to reach it.
_TASKS_PER_CORE = 4
_INDEX_CHUNK_BYTES = 1 << 20


class Vectors(NamedTuple):
    """Ids in ascending order and a matrix with one vector row per id."""

    ids: np.ndarray
    matrix: np.ndarray

    def row_of(self, vec_id: int) -> np.ndarray:
        """Return the row index of ``vec_id`` as an array, which is empty if the id is not found."""
        return np.arange(
            np.searchsorted(self.ids, vec_id),
            np.searchsorted(self.ids, vec_id, "right"),
        )


class Hits(NamedTuple):
    """A query's top results, sorted by descending score with ties broken by ascending id."""

    ids: np.ndarray
    scores: np.ndarray

    def merged(self, ids: np.ndarray, scores: np.ndarray, k: int) -> "Hits":
        """Merge these hits with the given candidates and return the top ``k``."""
        if len(scores) > k:
            top_indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            ids = ids[top_indices]
            scores = scores[top_indices]
        ids = np.append(self.ids, ids)
        scores = np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[:k]
        return Hits(ids[order], scores[order])


class ShardIndex(Protocol):
    """A search index over one shard of the corpus."""

    def improve(
        self, queries: Vectors, current_hits: Sequence[Hits], k: int
    ) -> Iterable[Hits]:
        """Return each query's top ``k`` across ``current_hits`` and this shard, excluding self-matches."""


@dataclass(frozen=True)
class Tiling:
    """Approximate tile size: one shard of ``shard_components`` values by one block of ``block_queries`` queries."""

    shard_components: int = 1 << 22
    block_queries: int = 8192


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id`` and ``vector``, dropping rows with a null or non-finite value in either.

    Rows are deduplicated by id, keeping the greatest vector.
    """
    vectors = df.select(
        column(id_column).cast("long"), column(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    valid_vectors = vectors.where(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum vector dimension."""
    return tuple(
        vectors.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
    )


def search_in_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    build_index: Callable[[Vectors], ShardIndex],
    score_type: str,
    tiling: Tiling,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and a ``score`` of SQL type ``score_type``.

    Rows are hash-partitioned by id, so duplicate vectors do not cause skew. If there are too few query blocks to keep
    the cluster busy, the shards are split into groups and each block is searched once per group.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (n_queries, query_dim), (n_rows, corpus_dim) = get_matrix_shape(
        queries
    ), get_matrix_shape(corpus)
    dim = max(query_dim, corpus_dim, 1)
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(1, math.ceil(n_rows * dim / tiling.shard_components))
    n_blocks = max(
        math.ceil(n_queries / tiling.block_queries), math.ceil(n_cores / n_shards)
    )
    n_shard_groups = min(n_shards, math.ceil(_TASKS_PER_CORE * n_cores / n_blocks))
    prepare_workers(corpus.sparkSession)
    index_folder = _store_indexes(corpus, n_shards, dim, build_index)
    output_ddl = f"query_id long, vec_id long, score {score_type}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def search_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        query_vectors, (fs, root) = _as_vectors(block, dim), resolve_file_system(
            index_folder
        )
        top_hits = [Hits(np.empty(0, np.int64), np.empty(0, np.int64))] * len(
            query_vectors.ids
        )
        for shard in range(key[0].as_py() % n_shard_groups, n_shards, n_shard_groups):
            if (
                fs.get_file_info(path := f"{root}/shard={shard}").type
                == FileType.Directory
            ):
                chunks = pq.read_table(path, filesystem=fs, partitioning=None).sort_by(
                    "number"
                )["piece"]
                top_hits = list(
                    pickle.loads(b"".join(chunks.to_pylist())).improve(
                        query_vectors, top_hits, k
                    )
                )
        query_ids = np.repeat(query_vectors.ids, [len(hits.ids) for hits in top_hits])
        return pa.table(
            [query_ids, *map(np.concatenate, zip(*top_hits, strict=True))],
            schema=arrow_schema,
        )

    first_task_expr = f"pmod(xxhash64(id), {n_blocks}) * {n_shard_groups}"
    tasks = queries.selectExpr(
        "*",
        f"explode(sequence({first_task_expr}, {first_task_expr} + {n_shard_groups - 1})) AS task",
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    hits = _repartition_and_group(
        tasks, "task", n_blocks * n_shard_groups
    ).applyInArrow(search_block, output_ddl)
    return hits.select("query_id", rank, "vec_id", "score").where(f"rank <= {k}")


def _store_indexes(
    corpus: DataFrame,
    n_shards: int,
    dim: int,
    build_index: Callable[[Vectors], ShardIndex],
) -> str:
    """Write each non-empty shard's index as numbered chunks to a table partitioned by shard, and return its path."""

    def index_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        payload = pickle.dumps(build_index(_as_vectors(shard, dim)))
        chunks = [
            payload[start : start + _INDEX_CHUNK_BYTES]
            for start in range(0, len(payload), _INDEX_CHUNK_BYTES)
        ]
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(chunks)),
                "number": np.arange(len(chunks)),
                "piece": chunks,
            }
        )

    folder = spool_folder(corpus.sparkSession, "indexes")
    sharded = corpus.withColumn("shard", F.pmod(F.xxhash64("id"), n_shards))
    indexes = _repartition_and_group(sharded, "shard", n_shards).applyInArrow(
        index_shard, "shard long, number long, piece binary"
    )
    indexes.write.parquet(folder, partitionBy="shard")
    return folder


def _repartition_and_group(df: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by ``key``, explicitly over-partitioning so that small but compute-heavy groups rarely share a task."""
    return df.repartition(min(8 * n_groups, _MAX_TASKS), key).groupBy(key)


def _as_vectors(table: pa.Table, dim: int) -> Vectors:
    """Convert an Arrow table to ``Vectors``, zero-padding shorter vectors to ``dim``."""
    ids, vectors = table.select(["id", "vector"]).sort_by("id").columns
    matrix = np.zeros((len(ids), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return Vectors(ids.to_numpy(), matrix)
