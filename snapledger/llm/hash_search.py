"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A vector's binary code is the signs of its coordinates under rotations learned by iterative quantisation (Gong and
Lazebnik, 2011). Codes are split into ``m`` substrings with an index each. Two codes at most ``r`` bits apart differ by
at most ``r / m`` bits in some substring, so probing around the query's substrings retrieves every code within ``r``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import count
from statistics import NormalDist
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.llm.arrays import sizes_to_offsets, concat_ranges, find_run_boundaries
from snapledger.llm.frames import spool
from snapledger.llm.tiles import (
    Hits,
    Tiling,
    Vectors,
    get_matrix_shape,
    search_in_tiles,
    filter_valid_vectors,
)

_ROTATION_ROUNDS = 10
_CALIBRATION_QUERIES = 200
# A substring should have about as many possible values as its index has rows.
_ROWS_FOR_WIDE_SUBSTRINGS = 1 << 13
# Sized so that the arrays for one batch of buckets fit in the CPU cache.
_BUCKET_BATCH_SIZE = 1 << 13


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    bits: int = 128,
    recall: float = 0.9,
    sample_rows: int = 4096,
    tiling: Tiling = Tiling(),
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product, among rows whose codes are within its Hamming radius.

    Rotations are learned from at most ``sample_rows`` vectors, and every row is indexed. As a query finds better
    matches, its radius shrinks to the distance that would contain an even better one with probability ``recall``. Close
    neighbours therefore need only a few probes; if the nearest are barely closer than the rest, the search widens to
    preserve recall. Candidates are ranked by their exact inner product in double precision.

    Returns ``query_id``, ``rank`` (1-based, ties broken by ascending id), ``vec_id`` and ``score``, with fewer than
    ``k`` rows only if there are fewer candidates. A query never matches its own id. Zero vectors and rows with a null
    id, vector or component or a non-finite component are excluded. Rows are deduplicated by id, keeping the greatest
    vector. Short vectors are zero-padded, and other columns are ignored.
    """
    if bits < 64 or bits % 64 or not 0 < recall < 1:
        raise ValueError("bits must be a multiple of 64, and recall between 0 and 1")
    queries, corpus = (
        spool(
            filter_valid_vectors(df, id_column, vector).filter(
                "exists(vector, x -> x <> 0)"
            ),
            "vectors",
        )
        for df in (queries, corpus)
    )
    coder = VectorHasher.learn(_sample_corpus(corpus, sample_rows), bits, recall, k)
    return search_in_tiles(
        queries, corpus, k, partial(HashedShard, coder=coder), "double", tiling
    )


@dataclass(frozen=True)
class VectorHasher:
    """Maps vectors to binary codes, and angles to Hamming radii with ``margin`` standard deviations of slack."""

    rotations: np.ndarray
    margin: float

    @classmethod
    def learn(cls, sample: np.ndarray, bits: int, recall: float, k: int) -> Self:
        """Fit the rotations, widening the margin if needed to reach ``recall`` on the sample's top ``k`` neighbours."""
        unit_vectors = sample / _l2_norms(sample)[:, None]
        dim = sample.shape[1]
        rng, rotations = np.random.default_rng(0), []
        for start in range(0, bits, dim):
            rotation = _orthonormalise(rng.normal(size=(dim, min(dim, bits - start))))
            for _ in range(_ROTATION_ROUNDS):
                # The second term regularises the rotation in directions that a small sample does not span.
                rotation = _orthonormalise(
                    unit_vectors.T @ np.sign(unit_vectors @ rotation) + dim * rotation
                )
            rotations.append(rotation)
        coder = cls(np.hstack(rotations), NormalDist().inv_cdf(recall))
        return replace(
            coder,
            margin=max(coder.margin, coder._margin_needed(unit_vectors, recall, k)),
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a binary code, packed into one row of 64-bit words."""
        dim = min(vectors.shape[1], len(self.rotations))
        return np.packbits(vectors[:, :dim] @ self.rotations[:dim] > 0, axis=1).view(
            np.uint64
        )

    def radius(self, cosine: float) -> int:
        """Return the Hamming search radius for a cosine similarity.

        Each bit differs with probability ``angle / pi``, so the distance at a given angle is approximately binomial.
        """
        mean, std = self._distance_at(cosine if math.isfinite(cosine) else -1)
        return min(math.ceil(mean + self.margin * std), self.rotations.shape[1])

    def _distance_at(
        self, cosines: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        bits = self.rotations.shape[1]
        flip_prob = np.arccos(np.clip(cosines, -1, 1)) / np.pi
        return bits * flip_prob, np.sqrt(bits * flip_prob * (1 - flip_prob) + 0.25)

    def _margin_needed(self, unit_vectors: np.ndarray, recall: float, k: int) -> float:
        if len(unit_vectors) <= k + 1:
            return 0.0
        cosines = unit_vectors[:_CALIBRATION_QUERIES] @ unit_vectors.T
        codes = self.codes(unit_vectors)
        nearest = np.argpartition(-cosines, k + 1, axis=1)[:, : k + 1]
        distances = np.bitwise_count(
            codes[:_CALIBRATION_QUERIES, None] ^ codes[nearest]
        ).sum(axis=2)
        mean, std = self._distance_at(np.take_along_axis(cosines, nearest, axis=1))
        return float(np.quantile((distances - mean) / std, recall))


class MultiIndex:
    """One hash table per code substring, mapping each substring value to the rows that contain it."""

    def __init__(self, codes: np.ndarray):
        self._bits = 16 if len(codes) >= _ROWS_FOR_WIDE_SUBSTRINGS else 8
        self._tables = 64 * codes.shape[1] // self._bits
        keys = self._keys(codes).ravel()
        bucket_sizes = np.bincount(keys, minlength=self._tables << self._bits)
        self._occupied = bucket_sizes > 0
        self._offsets = sizes_to_offsets(bucket_sizes).astype(np.int32)
        self._rows = (np.argsort(keys, kind="stable") // self._tables).astype(
            np.min_scalar_type(len(codes))
        )
        self._codes = codes

    def probe(self, code: np.ndarray, flips: int, radius: int) -> np.ndarray | None:
        """Return rows within ``radius`` that have a substring exactly ``flips`` bits from the query code's.

        The result may contain duplicates. Call with ``flips`` = 0, 1, 2 and so on until it returns ``None``. By then
        every row within ``radius`` has been returned, since any remaining row differs by at least ``flips`` bits in
        each substring. The radius may shrink between calls.
        """
        if (n_tables := radius - flips * self._tables + 1) <= 0:
            return None
        buckets = (
            self._keys(code)[:n_tables, None] ^ _bit_flip_masks(self._bits, flips)
        ).ravel()
        batches = (
            buckets[start : start + _BUCKET_BATCH_SIZE]
            for start in range(0, len(buckets), _BUCKET_BATCH_SIZE)
        )
        return np.concatenate([self._rows_in(batch, code, radius) for batch in batches])

    def _rows_in(
        self, buckets: np.ndarray, code: np.ndarray, radius: int
    ) -> np.ndarray:
        buckets = buckets.compress(self._occupied.take(buckets))
        starts = self._offsets.take(buckets)
        rows = self._rows.take(
            concat_ranges(starts, self._offsets[1:].take(buckets) - starts)
        )
        distances = np.zeros(len(rows), np.uint16)
        for candidate_words, query_word in zip(
            self._codes.take(rows, axis=0).T, code, strict=True
        ):
            distances += np.bitwise_count(candidate_words ^ query_word)
        return rows.compress(distances <= radius)

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        return codes.view(f"u{self._bits // 8}") + (
            np.arange(self._tables) << self._bits
        )


class HashedShard:
    """A :class:`snapledger.llm.tiles.ShardIndex` that uses a query's hits from earlier shards to narrow its radius."""

    def __init__(self, shard: Vectors, coder: VectorHasher):
        self._shard = shard
        self._coder = coder
        self._index = MultiIndex(coder.codes(shard.matrix))
        norms = _l2_norms(shard.matrix)
        self._longest = norms.max()
        self._shortest = norms.min()

    def improve(
        self, queries: Vectors, prior_hits: Sequence[Hits], k: int
    ) -> Iterator[Hits]:
        shard = self._shard
        codes = self._coder.codes(queries.matrix)
        for query_id, query, code, norm, hits in zip(
            *queries, codes, _l2_norms(queries.matrix), prior_hits, strict=True
        ):
            seen = np.zeros(len(shard.ids), bool)
            seen[shard.row_of(query_id)] = True
            radius = self._coder.radius(-1)
            for flips in count():
                if len(hits.ids) == k:
                    kth_score = hits.scores[-1]
                    cosine = (
                        kth_score
                        / norm
                        / (self._longest if kth_score > 0 else self._shortest)
                    )
                    radius = min(radius, self._coder.radius(cosine))
                if (rows := self._index.probe(code, flips, radius)) is None:
                    break
                rows = np.sort(rows.compress(~seen.take(rows)).astype(np.int32))
                rows = rows.take(find_run_boundaries(rows)[:-1])
                seen[rows] = True
                # Sum row by row so that identical vectors get identical scores regardless of their position.
                exact_scores = np.einsum(
                    "ij,j->i", shard.matrix.take(rows, axis=0), query
                )
                hits = hits.merged(shard.ids.take(rows), exact_scores, k)
            yield hits


def _sample_corpus(corpus: DataFrame, limit: int) -> np.ndarray:
    n_rows, dim = get_matrix_shape(corpus)
    rows = (
        corpus.filter(F.pmod(F.xxhash64("id"), max(1, n_rows // limit)) == 0)
        .orderBy(F.xxhash64("id"))
        .take(limit)
    )
    sample = np.zeros((len(rows), max(dim, 1)))
    for target, row in zip(sample, rows, strict=True):
        target[: len(row.vector)] = row.vector
    return sample


@cache
def _bit_flip_masks(bits: int, flips: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == flips)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1).clip(np.finfo(float).tiny)


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix with orthonormal columns."""
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
