"""Tests for log-frequency Bloom filter error bounds and for n-gram scores against an exact-count reference."""

import math
from collections import Counter
from pickle import dumps
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from snapledger.llm.bloom import (
    FilterEncoding,
    LogFrequencyFilter,
    build_shard,
    get_shard_ids,
)
from snapledger.llm.key_runs import merge_runs
from snapledger.llm.ngram_counts import KeySpace, sum_counts_by_key
from snapledger.llm.ngram_model import NgramModel
from tests.compare import rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_preserved_columns,
    with_conflicting_columns,
)

SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def reference_scores(
    training_texts: list[str | None], texts: list[str | None], prior: float
) -> list[tuple]:
    """Score texts with an in-memory trigram model, quantizing each count to the midpoint of its power-of-two bucket."""

    def extract_trigrams(text: str | None) -> list[tuple]:
        tokens = ["start"] * 3 + (text or "").encode().lower().split() + ["end"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def get_quantized_count(ngram: tuple) -> float:
        return counts[ngram] and 0.75 * 2 ** counts[ngram].bit_length() - 0.5

    counts = Counter(
        trigram[start:]
        for text in training_texts
        for trigram in extract_trigrams(text)
        for start in range(3)
    )
    total = 1 + sum(
        count + 1
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != ("start",)
    )
    results = []
    for doc_id, text in enumerate(texts):
        trigrams, score = extract_trigrams(text)[1:], 0
        for trigram in trigrams:
            probability = (get_quantized_count(trigram[2:]) + 1) / total
            for ngram in (trigram[1:], trigram):
                probability = (get_quantized_count(ngram) + prior * probability) / (
                    get_quantized_count(ngram[:-1]) + prior
                )
            score += math.log10(probability)
        unigram_counts = [counts[trigram[2:]] for trigram in trigrams]
        base_score = sum(math.log10((count + 1) / total) for count in unigram_counts)
        results.append(
            (
                doc_id,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                base_score,
                score,
            )
        )
    return results


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(6)
    encoding = FilterEncoding(hashes=4, bits=8)
    keys, absent_keys = rng.integers(1 << 64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.7, len(keys))
    shard_ids = get_shard_ids(keys, 3)
    shards = [
        (
            shard_id,
            build_shard(
                keys[shard_ids == shard_id], counts[shard_ids == shard_id], encoding
            ),
        )
        for shard_id in (2, 0, 1)
    ]
    bloom_filter = LogFrequencyFilter(encoding, 3, shards)
    level_errors = bloom_filter.levels(keys).astype(int) - encoding.levels(counts)
    assert (
        level_errors.min() == 0
        and np.mean(level_errors > 0) < 0.04
        and np.mean(bloom_filter.levels(absent_keys) > 0) < 0.04
    )
    default_filter = LogFrequencyFilter(
        FilterEncoding(), 1, [(0, build_shard(keys, counts, FilterEncoding()))]
    )
    assert np.mean(default_filter.levels(absent_keys) > 0) == pytest.approx(
        1 / 14, rel=0.1
    )
    assert (
        not LogFrequencyFilter(encoding, 3, shards[:1])
        .levels(keys[shard_ids != 2])
        .any()
    )
    assert encoding.counts(
        encoding.levels(np.array([0, 1, 2, 3, 4, 7, 8]))
    ).tolist() == [0, 1, 2.5, 2.5, 5.5, 5.5, 11.5]


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 30, 0], ids=["broadcast", "probes sent to the shards"]
)
def test_scores_match_reference_for_edge_case_and_long_texts(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("snapledger.llm.ngram_model.SCORING_BYTES", 10_000)
    rng = Random(10)
    training_texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 200) for _ in range(30))]
    texts = [*training_texts, generate_text(rng, 40_000), "THE SAME unseen"]
    model = NgramModel.train(
        with_conflicting_columns(documents(spark, training_texts)),
        prior=5,
        coding=FilterEncoding(hashes=8, bits=4096),
    )
    scored_df = model.score(
        with_conflicting_columns(documents(spark, texts)),
        broadcast_bytes=broadcast_bytes,
    )
    assert rows(scored_df, *SCORE_COLUMNS) == [
        pytest.approx(row, rel=1e-4)
        for row in reference_scores(training_texts, texts, 5)
    ]
    assert get_preserved_columns(scored_df) == set(CONFLICTING_COLUMNS) - {
        "n_tokens",
        "score",
    }


def test_word_order_affects_score_with_default_filter(spark):
    rng = Random(11)
    phrases = [generate_text(rng, 6) for _ in range(50)]
    fluent_text, *training_texts = (
        " ".join(rng.choices(phrases, k=30)) for _ in range(300)
    )
    shuffled_text = " ".join(rng.sample(fluent_text.split(), len(fluent_text.split())))
    model = NgramModel.train(documents(spark, training_texts))
    docs_df = documents(spark, [fluent_text, shuffled_text])
    fluent_row, shuffled_row = scores = rows(model.score(docs_df), *SCORE_COLUMNS)
    assert (
        fluent_row[3] == pytest.approx(shuffled_row[3])
        and fluent_row[4] > 0.6 * fluent_row[3]
        and shuffled_row[4] < shuffled_row[3]
    )
    assert rows(model.score(docs_df, broadcast_bytes=0), *SCORE_COLUMNS) == scores


def test_scores_are_independent_of_broadcast_limit(spark, monkeypatch):
    # Create enough shards that some fit within a quarter of the model size, regardless of core count.
    monkeypatch.setattr("snapledger.llm.ngram_model.SHARD_TEXT_BYTES", 16_000)
    rng = Random(13)
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    docs_df = documents(
        spark, [*(generate_text(rng, 400) for _ in range(60)), *["a copy"] * 40]
    )
    model = NgramModel.train(docs_df.filter("doc_id > 5"))

    def measure_and_broadcast(value):
        broadcast_sizes.append(len(dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", measure_and_broadcast)
    full_broadcast_scores = rows(model.score(docs_df), *SCORE_COLUMNS)
    assert (
        rows(
            model.score(docs_df, broadcast_bytes=broadcast_sizes[0] // 2),
            *SCORE_COLUMNS,
        )
        == full_broadcast_scores
    )
    assert broadcast_sizes[0] // 8 < broadcast_sizes[1] < broadcast_sizes[0] // 2


def test_partial_aggregation_emits_hot_key_once_and_preserves_counts(monkeypatch):
    monkeypatch.setattr("snapledger.llm.ngram_counts.CARRIED_KEYS", 30)
    rng = Random(14)
    key_space = KeySpace(order=3, shards=2)
    texts = pa.array(
        [f"hot {generate_text(rng, 50)} hot hot".encode() for _ in range(20)]
    )
    runs = pa.Table.from_batches(key_space.counted(texts[i : i + 1] for i in range(20)))
    keys, counts = merge_runs(runs, values=1)
    all_keys = key_space.keys(texts)[0]
    assert all(
        map(
            np.array_equal,
            sum_counts_by_key(keys, counts),
            np.unique(all_keys, return_counts=True),
        )
    )
    assert counts[keys == all_keys[0, 1]].tolist() == [60]


@pytest.mark.parametrize("broadcast_bytes", [0, -1])
def test_handles_empty_input(spark, broadcast_bytes):
    model = NgramModel.train(documents(spark, []))
    scored_df = model.score(
        documents(spark, ["a b"], [None]), broadcast_bytes=broadcast_bytes
    )
    assert rows(scored_df, *SCORE_COLUMNS) == [(None, 3, 0, 0, 0)]
    assert (
        rows(model.score(documents(spark, []), broadcast_bytes=broadcast_bytes)) == []
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 30, 0], ids=["broadcast", "probes sent to the shards"]
)
def test_scores_match_reference_with_many_small_shards(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("snapledger.llm.ngram_model.SHARD_TEXT_BYTES", 40)
    rng = Random(12)
    texts = [generate_text(rng, 100) for _ in range(20)]
    model = NgramModel.train(
        documents(spark, texts[:15]),
        prior=5,
        coding=FilterEncoding(hashes=8, bits=4096),
    )
    scored_df = model.score(documents(spark, texts), broadcast_bytes=broadcast_bytes)
    assert model.scorer.space.shards > 200
    assert rows(scored_df, *SCORE_COLUMNS) == [
        pytest.approx(row, rel=1e-4) for row in reference_scores(texts[:15], texts, 5)
    ]
