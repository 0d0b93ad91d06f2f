"""Exact top-k search by integer inner product, using term-at-a-time scoring."""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.llm.frames import spool
from snapledger.llm.tiles import (
    Hits,
    Tiling,
    Vectors,
    search_in_tiles,
    filter_valid_vectors,
)

# Queries are batched so that their dense score arrays hold about this many cells in total.
ACCUMULATOR_CELLS = 1 << 20
# If the product of two vectors' norms is below these bounds, every partial sum fits in 32 or 64 bits respectively.
_FITS_32_BITS, _FITS_64_BITS = 2e9, 9e18
_MAX_SCORE = 2**63 - 1


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    scale: float = 256,
    tiling: Tiling = Tiling(),
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find each query's top ``k`` matches by inner product, quantising every component ``x`` to ``floor(scale * x)``.

    Each corpus shard gets an inverted index with one posting list per dimension. Postings are weighted by the non-zero
    query terms and scatter-added into dense score arrays. The top hits of each array are selected and then merged.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score``, with fewer than ``k``
    rows if there are fewer candidates. A query never matches its own id. Rows with a null id, vector or component or a
    non-finite component are excluded. Finite vectors of any magnitude are supported, and the search fails only if a
    returned score overflows 64 bits. Duplicate ids resolve to the greatest vector. Shorter vectors are zero-padded,
    and other columns are ignored.
    """
    queries, corpus = (
        spool(filter_valid_vectors(df, id_column, vector), "vectors")
        for df in (queries, corpus)
    )
    ranked_df = search_in_tiles(
        queries, corpus, k, partial(InvertedIndexShard, scale=scale), "long", tiling
    )
    overflow_error = F.raise_error(
        F.format_string(
            "the score of %d for query %d exceeds 64 bits", "vec_id", "query_id"
        )
    )
    return ranked_df.withColumn(
        "score",
        F.when(F.abs("score") == _MAX_SCORE, overflow_error).otherwise(F.col("score")),
    )


class InvertedIndexShard:
    """A :class:`snapledger.llm.tiles.ShardIndex` that indexes oversized vectors separately to keep the rest fast."""

    def __init__(self, shard: Vectors, scale: float):
        self._scale = scale
        self._parts = [_Postings(group) for _, group in _quantise_vectors(shard, scale)]

    def improve(self, queries: Vectors, hits: Sequence[Hits], k: int) -> list[Hits]:
        hits = list(hits)
        for (query_indices, query_group), postings in product(
            _quantise_vectors(queries, self._scale), self._parts
        ):
            for index, query_id, scores in zip(
                query_indices,
                query_group.ids,
                postings.scores(query_group.matrix),
                strict=True,
            ):
                non_self_mask = postings.ids != query_id
                hits[index] = hits[index].merged(
                    postings.ids[non_self_mask], scores[non_self_mask], k
                )
        return hits


class _Postings:
    """Posting lists holding the indices and weights of the non-zero rows in each dimension."""

    def __init__(self, vectors: Vectors):
        self.ids = vectors.ids
        self._longest = _longest(vectors.matrix)
        weights = vectors.matrix.T.astype(_select_dtype(self._longest))
        self._lists = [
            (np.flatnonzero(term).astype(np.int32), term[term != 0, None])
            for term in weights
        ]

    def scores(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's scores for all rows, clamped to the 64-bit range."""
        dtype = _select_dtype(_longest(queries) * self._longest)
        batch_size = max(1, ACCUMULATOR_CELLS // len(self.ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(dtype)
            scores = np.zeros((len(self.ids), len(batch)), dtype)
            for term in np.flatnonzero((batch != 0).any(axis=0)):
                (rows, weights), query_indices = self._lists[term], np.flatnonzero(
                    batch[:, term]
                )
                # Scattering whole rows is much faster than scattering cells, so prefer it unless the term is rare.
                if 4 * len(query_indices) > len(batch):
                    scores[rows] = (
                        scores.take(rows, axis=0) + weights * batch[:, term].copy()
                    )
                else:
                    scores[np.ix_(rows, query_indices)] += (
                        weights * batch[query_indices, term]
                    )
            yield from (
                scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
                if dtype is object
                else scores
            ).T


def _quantise_vectors(
    vectors: Vectors, scale: float
) -> Iterator[tuple[np.ndarray, Vectors]]:
    """Yield (row indices, quantised vectors) groups: regular rows as int64 and oversized rows as Python integers."""

    def quantise(x: float) -> int:
        return math.floor(
            scale * x if math.isfinite(scale * x) else Fraction(scale) * Fraction(x)
        )

    with np.errstate(over="ignore"):
        quantised = np.floor(scale * vectors.matrix)
        is_oversized = np.square(quantised).sum(axis=1) >= _FITS_64_BITS
    if len(rows := np.flatnonzero(~is_oversized)):
        yield rows, Vectors(vectors.ids[rows], quantised[rows].astype(np.int64))
    if len(rows := np.flatnonzero(is_oversized)):
        exact_values = [
            list(map(quantise, vector)) for vector in vectors.matrix[rows].tolist()
        ]
        yield rows, Vectors(vectors.ids[rows], np.array(exact_values, object))


def _longest(matrix: np.ndarray) -> float:
    return (
        math.inf
        if matrix.dtype == object
        else max(np.linalg.norm(matrix, axis=1).max(), 1)
    )


def _select_dtype(bound: float) -> type:
    return (
        np.int32
        if bound < _FITS_32_BITS
        else np.int64 if bound < _FITS_64_BITS else object
    )
