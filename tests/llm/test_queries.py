"""Test the built-in queries and the pipeline on sample tables against Python reference implementations."""

import hashlib
import zlib
from itertools import accumulate, cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from snapledger.llm import queries
from snapledger.llm.frames import spool
from snapledger.session import create_small_df
from snapledger.sources.records import read_table
from tests.builders import local_path
from tests.compare import rows
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_lexical_search import reference_ranking
from tests.llm.test_mixing import reference_targets
from tests.llm.test_near_duplicates import all_pairs_groups
from tests.llm.test_ngram_model import reference_scores
from tests.llm.test_pii import reference_spans
from tests.llm.test_search import brute_force_knn, recall
from tests.llm.test_tokenizing import library, reference_token_ids

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(medium_dir) -> list[str]:
    return (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def vectors(medium_dir) -> np.ndarray:
    return np.array(
        pq.read_table(f"{medium_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def is_held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


def test_personal_data_spans(spark, medium_dir, texts):
    actual = rows(queries.personal_data_spans(spark, medium_dir))
    for (_, *counts, digest, spans), text in zip(actual, texts, strict=True):
        expected = [":".join(map(str, span)) for span in reference_spans(text)]
        assert counts == [
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(expected))
        assert [span for span in spans.split(",") if span in expected] == expected


def test_document_languages(spark, medium_dir, texts):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    held_out = rows(predictions_df.filter("held_out"), "doc_id", "lang = lang_pred")
    assert [doc_id for doc_id, _ in held_out] == [
        doc_id for doc_id in range(len(texts)) if is_held_out(doc_id, 4)
    ]
    assert np.mean([is_correct for _, is_correct in held_out]) >= 0.99


def test_bpe_round_trip(spark, medium_dir, texts):
    encoded = [reference_token_ids(queries.WORD_BPE, text) for text in texts]
    decode = library(queries.WORD_BPE).decode
    assert rows(queries.bpe_round_trip(spark, medium_dir)) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decode(ids, False)))
        for doc_id, ids in enumerate(encoded)
    ]


def test_exact_neighbours(spark, medium_dir, vectors):
    assert rows(queries.exact_neighbours(spark, medium_dir)) == brute_force_knn(
        np.floor(256 * vectors).astype(int), 50, 5
    )


def test_approximate_neighbours(spark, medium_dir, vectors):
    assert (
        recall(
            rows(queries.approximate_neighbours(spark, medium_dir)),
            brute_force_knn(vectors, 20, 20),
        )
        >= 0.95
    )


def test_packed_pieces(spark, medium_dir, texts):
    encoded = [[*reference_token_ids(queries.WORD_BPE, text), 2] for text in texts]
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert all(
        piece.ids_crc32 == crc32(encoded[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == (
        total_tokens := sum(map(len, encoded))
    )
    assert 4096 * len({piece.sequence_id for piece in pieces}) < 1.01 * total_tokens


def test_cached_token_counts(spark, medium_dir, texts):
    counts = [len(reference_token_ids(queries.PIECE_BPE, text)) for text in texts]
    assert rows(queries.cached_token_counts(spark, medium_dir)) == [
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id, text in enumerate(texts)
    ]


def test_language_model_scores(spark, medium_dir, texts):
    train_texts = [
        text for doc_id, text in enumerate(texts) if not is_held_out(doc_id, 7)
    ]
    actual = rows(queries.language_model_scores(spark, medium_dir))
    expected = reference_scores(train_texts, texts, 1000)
    train_tokens = sum(len(text.encode().split()) + 1 for text in train_texts)
    for row, (doc_id, n_tokens, n_known, base_score, score) in zip(
        actual, expected, strict=True
    ):
        assert row[:6] == (
            doc_id,
            is_held_out(doc_id, 7),
            n_tokens,
            n_known,
            train_tokens,
            pytest.approx(base_score, rel=1e-12),
        )
        assert row[6] == pytest.approx(score, rel=0.05, abs=3)


def test_token_file_round_trip(spark, medium_dir, texts):
    encoded = [[*reference_token_ids(queries.BYTE_BPE, text), 0] for text in texts]
    offsets = list(accumulate(map(len, encoded), initial=0))
    assert rows(queries.token_file_round_trip(spark, medium_dir)) == [
        (doc_id, offsets[doc_id], len(ids), crc32(ids))
        for doc_id, ids in enumerate(encoded)
    ]


def test_near_duplicate_components(spark, medium_dir, texts):
    assert rows(
        queries.near_duplicate_components(spark, medium_dir)
    ) == all_pairs_groups(texts)


def test_source_mixture(spark, medium_dir, texts):
    mixture_df = queries.source_mixture(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    actual = mixture_df.drop("text").orderBy("doc_id").collect()
    assert [row.size for row in actual] == [
        len(text.encode().split()) for text in texts
    ]
    rows_by_source = {
        source: [row for row in actual if row.source == source]
        for source in sorted({row.source for row in actual})
    }
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(
        source_sizes, dict(zip(rows_by_source, cycle([1, 2, 3]))), 1
    ).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= (max(row.size for row in source_rows) + 1) / 2
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size)
            for row in source_rows
        )


def test_benchmark_matches(spark, medium_dir, texts):
    items = rows(read_table(spark, medium_dir, "benchmark"), "item_id", "text")
    assert rows(queries.benchmark_matches(spark, medium_dir)) == reference_ranking(
        items, list(enumerate(texts)), 10
    )


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    sample_df = read_table(spark, sample_dir, "documents")
    invalid_rows = [
        (-1, None, None, None, None),
        (-2, "12 34", "en", "src0", 5),
        (None, "", "en", None, 0),
    ]
    invalid_df = create_small_df(spark, invalid_rows, DOCUMENTS_SCHEMA)
    stage_dfs = [
        with_conflicting_columns(
            sample_df.union(sample_df.filter("doc_id < 5")).union(invalid_df)
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(spool(stage(spark, stage_dfs[-1], sample_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, identified, deduplicated, masked = (
        rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    assert set(identified) <= set(raw[3:]) and len(identified) >= 0.98 * len(raw[3:])
    groups = all_pairs_groups([text for _, text in identified])
    assert deduplicated == [
        row
        for row, (*_, is_retained) in zip(identified, groups, strict=True)
        if is_retained
    ]
    for before, after in zip(deduplicated, masked, strict=True):
        assert (before != after) == bool(
            reference_spans(before[1]) or 'token = "' in before[1]
        )
        assert after[1].count('token = "[SECRET]"') == before[1].count('token = "')
    assert (
        not any(reference_spans(text) for _, text in masked)
        and stage_dfs[3].filter("n_chars <> length(text)").isEmpty()
    )
    assert rows(stage_dfs[4].groupBy("doc_id").sum("length")) == [
        (doc_id, len(reference_token_ids(queries.WORD_BPE, text)) + 1)
        for doc_id, text in masked
    ]


def test_pipeline_handles_empty_table(spark, workspace):
    create_small_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        workspace.path("documents.parquet")
    )
    assert rows(corpus_pipeline.run(spark, workspace.root)) == []


def test_pipeline_retains_unlabelled_documents_and_leaves_no_unmasked_copy(
    spark, workspace
):
    # The email address is synthetic test data.
    unlabelled_rows = [
        (1, "write to jo@example.org today", None, "s", 29),
        (2, "another text", None, None, 12),
    ]
    create_small_df(spark, unlabelled_rows, DOCUMENTS_SCHEMA).write.parquet(
        workspace.path("documents.parquet")
    )
    shared_dir = local_path(workspace.root).parent
    existing_paths = set(shared_dir.iterdir())
    pieces_df = corpus_pipeline.run(spark, workspace.root)
    assert rows(pieces_df, "doc_id") == [(1,), (2,)]
    new_paths = set(shared_dir.iterdir()) - existing_paths
    assert {
        file.parent.name
        for directory in new_paths
        for file in directory.rglob("*.parquet")
    } == {"packing"}
