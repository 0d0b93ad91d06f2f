"""Tests comparing near-duplicate grouping with a brute-force all-pairs reference."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from snapledger.llm.minhash import SimilarityConfig
from snapledger.llm.near_duplicates import (
    _DuplicateSearch,
    drop_near_duplicates,
    near_duplicate_groups,
)
from snapledger.llm.prefix_filter import PrefixFilter
from snapledger.llm.union_find import finish_remainder
from snapledger.operators.components import with_components
from snapledger.session import create_small_df
from tests.compare import rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.test_graphs import brute_force_groups, groups


def all_pairs_groups(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized
    ]
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = {
        doc_id: min(group)
        for group in brute_force_groups(range(len(texts)), edges)
        for doc_id in group
    }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in range(len(texts))
    ]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_templated_pages(
    rng: Random, num_pages: int
) -> tuple[list[str], list[tuple[int, int]]]:
    """Return 300-word templated pages and their near-duplicate pairs.

    Each page fills 15 slots with one of 8 values. Each slot appears in 5 of the page's 296 shingles.
    """
    slot_values = np.array([rng.choices(range(8), k=15) for _ in range(num_pages)])
    texts = [
        " ".join(
            f"w{i}={page_values[i // 20]}" if i % 20 == 10 else f"w{i}"
            for i in range(300)
        )
        for page_values in slot_values
    ]
    differing_shingles = 5 * (slot_values[:, None] != slot_values).sum(axis=2)
    return texts, list(
        map(
            tuple,
            np.argwhere(
                np.triu(
                    100 * (296 - differing_shingles) >= 75 * (296 + differing_shingles),
                    1,
                )
            ).tolist(),
        )
    )


def test_half_key_collision_rate_matches_theory():
    similarity = SimilarityConfig(words=1)
    texts = [
        " ".join(f"{pair}-{start + word}" for word in range(35))
        for pair in range(3000)
        for start in (0, 5)
    ]
    half_keys = np.array(
        similarity.signatures(pa.array(texts).cast(pa.binary()))
        .field("halves")
        .to_pylist()
    )
    collision_counts = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(20 * 0.75**2, rel=0.02)
    assert collision_counts.var() == pytest.approx(
        20 * 0.75**2 * (1 - 0.75**2), rel=0.1
    )
    assert similarity.miss_probability(0.75) < 2e-6


@pytest.mark.parametrize(
    "small_bucket",
    [1, 12, 1000],
    ids=["all buckets crowded", "as usual", "none crowded"],
)
def test_groups_match_all_pairs_reference(spark, monkeypatch, small_bucket):
    monkeypatch.setattr("snapledger.llm.near_duplicates.SMALL_BUCKET", small_bucket)
    rng = Random(small_bucket)
    chain_words = generate_text(rng, 400).split()
    long_text = generate_text(rng, 30_000)
    boilerplate = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        "THE  Same\ntext",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 300),
        " ".join(long_text.split()[:20_000]),
    ]
    texts += [
        " ".join(chain_words[start : start + 74])
        for start in (*range(0, 150, 10), *range(200, 300, 11))
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 40))}" for _ in range(60)
    ]
    for original in (generate_text(rng, num_words) for num_words in (30, 60, 100, 150)):
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(40)
        ]
    rng.shuffle(texts)
    assert rows(
        near_duplicate_groups(with_conflicting_columns(documents(spark, texts)))
    ) == all_pairs_groups(texts)


def test_large_groups_and_shared_boilerplate_generate_few_candidate_pairs_per_document(
    spark, monkeypatch
):
    rng = Random(12)
    candidate_counts = []
    original_plausible = _DuplicateSearch._plausible
    monkeypatch.setattr(
        _DuplicateSearch,
        "_plausible",
        lambda self, pairs: candidate_counts.append(pairs.count())
        or original_plausible(self, pairs),
    )
    original = generate_text(rng, 200)
    boilerplate = generate_text(rng, 70)
    texts = [original] * 1000 + [
        apply_random_edits(rng, original, 2) for _ in range(1000)
    ]
    texts += [f"{boilerplate} {generate_text(rng, 30)}" for _ in range(1000)]
    deduplicated_df = near_duplicate_groups(documents(spark, texts)).filter("kept")
    assert rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (0, *range(2000, 3000))
    ]
    assert sum(candidate_counts) < 20 * len(texts)


def test_candidate_pairs_scale_roughly_linearly_for_templated_pages(spark, monkeypatch):
    pair_counts = Counter()
    original_plausible = _DuplicateSearch._plausible
    original_compared = PrefixFilter._compared

    def record_pair_count(pairs):
        pair_counts[num_pages] += pairs.count()
        return pairs

    monkeypatch.setattr(
        _DuplicateSearch,
        "_plausible",
        lambda self, pairs: original_plausible(self, record_pair_count(pairs)),
    )
    monkeypatch.setattr(
        PrefixFilter,
        "_compared",
        lambda *args, **kwargs: record_pair_count(original_compared(*args, **kwargs)),
    )
    for num_pages in (500, 2000):
        texts, edges = generate_templated_pages(Random(num_pages), num_pages)
        actual = rows(
            near_duplicate_groups(documents(spark, texts)), "doc_id", "component_id"
        )
        assert groups(actual) == brute_force_groups(range(num_pages), edges)
    assert pair_counts[2000] < min(6 * pair_counts[500], 200 * 2000)


@pytest.mark.parametrize("block_nodes", [9, 1024])
def test_prefix_filter_finds_all_cross_component_edges_for_any_block_size(
    spark, monkeypatch, block_nodes
):
    monkeypatch.setattr("snapledger.llm.prefix_filter.BLOCK_NODES", block_nodes)
    similarity, prefix_filter, (texts, edges) = (
        SimilarityConfig(),
        PrefixFilter(75),
        generate_templated_pages(Random(3), 300),
    )
    pages = pa.array(texts).cast(pa.binary())
    components = [node if node % 3 else 0 for node in range(300)]
    hashes = similarity.hashed_sets(pages)
    sketches = similarity.signatures(pages).field("sketch")
    nodes = list(
        zip(
            range(300),
            components,
            hashes.to_pylist(),
            sketches.to_pylist(),
            strict=True,
        )
    )
    sets_df = spark.createDataFrame(
        nodes, "node long, component long, hashes array<long>, sketch array<long>"
    )
    pairs = rows(
        prefix_filter.close_pairs(
            prefix_filter.postings(sets_df).join(
                sets_df.select("node", "sketch"), "node"
            )
        ),
        "a",
        "b",
    )
    cross_component_edges = {
        frozenset((a, b)) for a, b in edges if components[a] != components[b]
    }
    assert cross_component_edges and cross_component_edges <= set(map(frozenset, pairs))
    assert all(components[a] < components[b] for a, b in pairs) and len(
        set(pairs)
    ) == len(pairs) < 20 * len(cross_component_edges)


def test_prefix_filter_does_not_compare_overlapping_sets_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("snapledger.llm.prefix_filter.BLOCK_NODES", 50)
    captured_tiles = []
    original_compared = PrefixFilter._compared
    prefix_filter = PrefixFilter(75)
    monkeypatch.setattr(
        PrefixFilter,
        "_compared",
        lambda *args, **kwargs: captured_tiles.append(args[1])
        or original_compared(*args, **kwargs),
    )
    # All sets share 80 shingles. The 20 small sets add one unique shingle and match every set; the rest add 20.
    unique_shingles_expr = "sequence(100 * id, 100 * id + if(id <= 20, 0, 19))"
    sets_df = spark.range(1, 1021).selectExpr(
        "id AS node",
        "id AS component",
        f"sequence(1L, 80L) || {unique_shingles_expr} AS hashes",
    )
    postings_df = prefix_filter.postings(sets_df).selectExpr(
        "*", "array_repeat(0L, 16) AS sketch"
    )
    assert prefix_filter.close_pairs(postings_df).count() == 20 * 19 // 2 + 20 * 1000
    # The 1,000 large sets are replicated to the two blocks holding the small sets, not to their own 20 blocks.
    assert captured_tiles[0].count() == 1000 * 2 + 19 * 22 + 21


@pytest.mark.parametrize("finished_edges", [50, 1000])
def test_components_are_independent_of_union_find_threshold(
    spark, monkeypatch, finished_edges
):
    monkeypatch.setattr("snapledger.llm.union_find.FINISHED_EDGES", finished_edges)
    rng = Random(13)
    edges = [
        *pairwise(range(200)),
        *((rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(170)),
    ]
    components_df = with_components(
        spark.range(500),
        "id",
        create_small_df(spark, edges, "a long, b long"),
        finish_remainder,
    )
    assert groups(rows(components_df)) == brute_force_groups(range(500), edges)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = documents(
        spark,
        ["a", "a", "A", "b", "b", "c", None, None, ""],
        [4, 4, 4, 4, None, None, 6, 6, 7],
    )
    assert rows(near_duplicate_groups(docs_df)) == [
        (None, 1, None, True),
        (None, 1, 4, False),
        *[(4, 1, 4, True)] * 4,
        *[(6, 0, 6, True)] * 2,
        (7, 0, 7, True),
    ]
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs_df))
    assert rows(deduplicated_df, "doc_id", "lower(text)") == [
        (None, "c"),
        (4, "a"),
        (4, "b"),
        (6, None),
        (7, ""),
    ]
    assert get_preserved_columns(deduplicated_df) == set(CONFLICTING_COLUMNS)
    assert rows(drop_near_duplicates(documents(spark, []))) == []
