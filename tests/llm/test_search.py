"""Test exact and approximate vector search against a brute-force baseline."""

from itertools import count, takewhile

import numpy as np
import pytest

from snapledger.llm.exact_search import InvertedIndexShard, exact_top_k
from snapledger.llm.hash_search import MultiIndex, nearest_neighbours
from snapledger.llm.tiles import Tiling, search_in_tiles
from snapledger.session import create_small_df
from tests.compare import rows
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [float("nan"), 1.0]),
    (93, [-float("inf"), 1.0]),
    (None, [9.0, 9.0]),
]


def table(spark, matrix: np.ndarray):
    return create_small_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def brute_force_knn(matrix: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(matrix), query_stride):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
        & {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    ) / len(expected)


@pytest.mark.parametrize(
    ("density", "size"),
    [(1, 1), (0.05, 1), (1, 1e5)],
    ids=["dense", "sparse", "beyond 32 bits"],
)
def test_exact_search_matches_brute_force_across_tiles(spark, density, size):
    rng = np.random.default_rng(3)
    matrix = size * rng.normal(size=(600, 24)) * (rng.random((600, 24)) < density)
    matrix[::3] = matrix[0]
    vectors_df = table(spark, matrix)
    result_df = exact_top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, tiling=Tiling(4000, 25)
    )
    assert rows(result_df) == brute_force_knn(
        np.floor(256 * matrix).astype(np.int64), 10, 5
    )


def test_exact_search_handles_edge_cases(spark):
    edge_cases = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-0.001]),
        (2, [-5.0]),
        (3, []),
        *INVALID_VECTORS,
    ]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, edge_cases, VECTORS_SCHEMA)
    )
    assert rows(exact_top_k(vectors_df, vectors_df, 5)) == [
        (1, 1, 3, 0),
        (1, 2, 2, -256),
        (2, 1, 3, 0),
        (2, 2, 1, -256),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]


def test_large_values_score_exactly_and_overflow_raises_only_within_top_k(spark):
    large_vectors = [
        [1, 0, 0],
        [0.5, 2e7, 0],
        [0.25, 1e308, -1e308],
        [-1e30, 0, 0],
        [2, 0, 0],
        [1, 1e7, 1e7],
    ]
    vectors_df = table(spark, np.array(large_vectors))
    assert rows(exact_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 4)) == [
        (0, 1, 4, 131072),
        (0, 2, 5, 65536),
        (0, 3, 1, 32768),
        (0, 4, 2, 16384),
    ]
    assert rows(
        exact_top_k(vectors_df.filter("vec_id = 5"), vectors_df.filter("vec_id = 2"), 1)
    ) == [(5, 1, 2, 16384)]
    with pytest.raises(Exception, match="score of 3 for query 0 exceeds 64 bits"):
        rows(exact_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5))


def test_each_shard_is_indexed_once_across_query_blocks(spark):
    matrix = np.random.default_rng(6).normal(size=(400, 10))
    indexed_count = spark.sparkContext.accumulator(0)
    vectors_df = table(spark, matrix).toDF("id", "vector")

    def build_index(shard):
        indexed_count.add(len(shard.ids))
        return InvertedIndexShard(shard, 256)

    result_df = search_in_tiles(
        vectors_df,
        vectors_df,
        3,
        build_index,
        "long",
        Tiling(shard_components=1000, block_queries=8),
    )
    assert rows(result_df) == brute_force_knn(
        np.floor(256 * matrix).astype(np.int64), 1, 3
    )
    assert indexed_count.value == 400


@pytest.mark.parametrize(
    "size", [500, 9000], ids=["narrow substrings", "wide substrings"]
)
@pytest.mark.parametrize("radius", [0, 7, 8, 31, 50, 128])
def test_probe_returns_exactly_the_codes_within_hamming_radius(size, radius):
    rng = np.random.default_rng(4)
    bit_flips = rng.random((size, 128)) < np.linspace(0, 1, size)[:, None]
    codes = np.packbits(bit_flips ^ (rng.random(128) < 0.5), axis=1).view(np.uint64)
    index = MultiIndex(codes)
    probe_results = takewhile(
        lambda hits: hits is not None,
        (index.probe(codes[0], step, radius) for step in count()),
    )
    assert set(np.concatenate(list(probe_results))) == set(
        np.flatnonzero(bit_flips.sum(axis=1) <= radius)
    )


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "lengths vary", "off centre", "flat", "wide"]
)
def test_approximate_search_has_high_recall_and_exact_scores(spark, shape):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(2000, {"flat": 3, "wide": 200}.get(shape, 48)))
    if shape == "clustered":
        matrix = 0.2 * matrix + matrix[rng.integers(30, size=2000)]
    matrix += 2 * (shape == "off centre")
    matrix *= (
        rng.lognormal(size=2000)
        if shape == "lengths vary"
        else 1 / np.linalg.norm(matrix, axis=1)
    )[:, None]
    vectors_df = table(spark, matrix)
    actual = rows(
        nearest_neighbours(
            vectors_df.filter("vec_id % 20 = 0"),
            vectors_df,
            10,
            tiling=Tiling(matrix.size // 2, 60),
        )
    )
    expected = brute_force_knn(matrix, 20, 10)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95
    exact_scores = [
        matrix[query_id] @ matrix[vec_id] for query_id, _, vec_id, _ in actual
    ]
    assert [score for *_, score in actual] == pytest.approx(exact_scores, rel=1e-12)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_approximate_search_handles_edge_cases(spark):
    edge_cases = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (3, [0.0, 0.0]),
        (5, [1.0, 1.0]),
        (4, [1.0, 1.0]),
        *INVALID_VECTORS,
    ]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, edge_cases, VECTORS_SCHEMA)
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (2, 4, 5)"), vectors_df, 20
    )
    assert rows(result_df) == [(1, 1, 4, 1.0), (1, 2, 5, 1.0), (1, 3, 2, -2.0)]


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_returns_no_rows_without_queries_or_candidates(spark, search):
    single_df = create_small_df(spark, [(0, [1.0])], VECTORS_SCHEMA)
    empty_df = create_small_df(spark, [], VECTORS_SCHEMA)
    assert (
        rows(search(single_df, empty_df, 3))
        == rows(search(empty_df, single_df, 3))
        == rows(search(single_df, single_df, 3))
        == []
    )
