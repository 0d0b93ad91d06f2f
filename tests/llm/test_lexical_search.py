"""Tests comparing ranked lexical search with a brute-force BM25 reference."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from snapledger.llm.lexical_search import Bm25, ItemHeaps, ranked_search
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def extract_terms(text: str | None) -> list[bytes]:
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_ranking(items: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in docs
        if (counts := Counter(extract_terms(text)))
    ]
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    length_factors = [
        25 + 75 * counts.total() * num_docs // total_terms
        for _, counts in doc_term_counts
    ]

    def score_document(terms: list[bytes], counts: Counter, length_factor: int) -> int:
        matches = [(counts[term], doc_freqs[term]) for term in terms if term in counts]
        tf_idf_pairs = [
            (tf, math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1))))
            for tf, doc_freq in matches
        ]
        return sum(
            idf * (10**9 * tf // (1000 * tf + 8 * length_factor))
            for tf, idf in tf_idf_pairs
        )

    ranked = []
    candidates = [
        (doc_id, counts, factor)
        for (doc_id, counts), factor in zip(
            doc_term_counts, length_factors, strict=True
        )
        if doc_id is not None
    ]
    for item_id, text in items:
        terms = extract_terms(text)
        top_k = sorted(
            (-score_document(terms, counts, factor), doc_id)
            for doc_id, counts, factor in candidates
        )[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return ranked


def create_items_df(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 6000], ids=["one block", "several blocks"]
)
def test_ranking_matches_brute_force(spark, block_bytes):
    rng = Random(4)
    texts = [
        generate_text(rng, rng.randint(1, 300), rng.choice(["aa", "bb", "cc"]))
        for _ in range(300)
    ]
    texts[::3] = [texts[0]] * 100
    queries = [
        texts[0],
        *(
            generate_text(rng, 12, language).title()
            for language in ["aa", "bb", "cc"] * 7
        ),
    ]
    result_df = ranked_search(
        create_items_df(spark, queries),
        documents(spark, texts).repartition(5),
        7,
        block_bytes=block_bytes,
    )
    assert rows(result_df) == reference_ranking(
        list(enumerate(queries)), list(enumerate(texts)), 7
    )


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "filler " * 500_000 + "needle",
        "the same text",
        "the needle without an id",
    ]
    ids = [*range(len(texts) - 2), 14, None]
    queries = [*EDGE_CASE_TEXTS, "NEEDLE needle", "unheard of"]
    items_df = create_items_df(
        spark, ["same", *queries, "a lesser text"], [None, *range(len(queries)), 14]
    )
    result_df = ranked_search(
        with_conflicting_columns(items_df),
        with_conflicting_columns(documents(spark, texts, ids)),
    )
    assert rows(result_df) == reference_ranking(
        [(None, "same"), *enumerate(queries)], list(zip(ids, texts, strict=True)), 10
    )


@pytest.mark.parametrize(
    ("asked", "texts"),
    [([], ["a"]), (["a"], []), ([None], ["a"]), (["a"], [None, "?"])],
)
def test_empty_queries_or_documents_return_no_rows(spark, asked, texts):
    assert (
        rows(ranked_search(create_items_df(spark, asked), documents(spark, texts)))
        == []
    )


def test_full_heap_breaks_score_ties_by_smallest_id():
    heaps = ItemHeaps(np.array([70, 80]), 2)
    for doc_id in (5, 9, 7, 1, 8):
        heaps.offer(np.array([doc_id]), np.array([[3, 0]]))
    assert sorted(zip(*heaps.to_arrow().to_pydict().values(), strict=True)) == [
        (70, 1, 3),
        (70, 5, 3),
    ]


def test_length_factors_do_not_overflow_on_large_corpus():
    assert Bm25().length_factors(np.array([10**8]), 10**11, 10**14).tolist() == [
        25 + 75 * 10**5
    ]
