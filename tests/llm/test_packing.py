"""Tests that best-fit packing selects the right windows and packs every token exactly once."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.llm.packing import (
    BestFitPacker,
    DocumentChunk,
    assemble_sequences,
    pack_documents,
)
from snapledger.llm.queries import WORD_BPE, tokenizer_path
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokenizing import reference_token_ids

END = 2


def place_all(packer: BestFitPacker, lengths: list[int]) -> list:
    chunks = (
        DocumentChunk(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )
    return [window for chunk in chunks for window in packer.place(chunk)]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[len(chunk.ids) for chunk in window.pieces] for window in windows]


def test_places_chunks_by_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(capacity=10, limit=2, slack=10)
    assert get_piece_lengths(place_all(packer, [5, 7, 2, 6, 4, 23])) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
    ]
    assert get_piece_lengths(packer.leftovers()) == [[5, 3]]


@given(st.lists(st.integers(1, 19), max_size=60), st.integers(1, 5))
def test_packer_with_max_slack_matches_bounded_best_fit(lengths, limit):
    open_free_space, closed_free_space = [], []
    for length in lengths:
        if not any(free >= length for free in open_free_space):
            if len(open_free_space) == limit:
                closed_free_space.append(
                    open_free_space.pop(open_free_space.index(min(open_free_space)))
                )
            open_free_space.append(20)
        open_free_space[
            open_free_space.index(
                min(free for free in open_free_space if free >= length)
            )
        ] -= length
        if 0 in open_free_space:
            closed_free_space.append(open_free_space.pop(open_free_space.index(0)))
    packer = BestFitPacker(capacity=20, limit=limit, slack=20)
    emitted_free_space = [
        window.free
        for length in lengths
        for window in packer.place(DocumentChunk(0, length, 0, np.zeros(length)))
    ]
    assert (
        emitted_free_space,
        sorted(window.free for window in packer.leftovers()),
    ) == (closed_free_space, sorted(open_free_space))


def test_window_exceeding_slack_is_filled_before_closing():
    packer = BestFitPacker(capacity=10, limit=1, slack=1)
    assert get_piece_lengths(place_all(packer, [6, 6, 7, 5])) == [[6, 4], [2, 7]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50)), st.integers(1, 6), st.integers(0, 16))
def test_preserves_all_tokens_and_leaves_at_most_one_underfilled_window(
    lengths, limit, slack
):
    packer = BestFitPacker(16, limit, slack)
    windows = [*place_all(packer, lengths), *packer.drain()]
    chunks = [chunk for window in windows for chunk in window.pieces]
    assert sorted(
        (chunk.doc_id, int(token)) for chunk in chunks for token in chunk.ids
    ) == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]
    assert all(chunk.ids[0] == chunk.start for chunk in chunks)
    token_counts = list(map(sum, get_piece_lengths(windows)))
    assert (
        max(token_counts, default=0) <= 16
        and sum(16 - count > slack for count in token_counts) <= 1
    )


def test_edge_case_and_long_documents_round_trip_through_packing(spark, monkeypatch):
    monkeypatch.setattr("snapledger.llm.packing.MERGE_FAN_IN", 2)
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randint(1, 150)) for _ in range(300)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts)).repartition(4)
    chunks_df = pack_documents(
        docs_df, tokenizer_path(WORD_BPE), END, capacity=300, open_windows=4
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks_df, 9, 300).collect()
    }

    reconstructed = defaultdict(list)
    layout = defaultdict(list)
    placements = rows(chunks_df, "doc_id", "start", "length", "sequence_id", "offset")
    for doc_id, start, length, sequence_id, offset in placements:
        assert start == len(reconstructed[doc_id])
        reconstructed[doc_id] += np.frombuffer(sequences[sequence_id].ids, "<u4")[
            offset : offset + length
        ].tolist()
        layout[sequence_id].append((offset, length))
    assert reconstructed == {
        doc_id: [*reference_token_ids(WORD_BPE, text), END]
        for doc_id, text in enumerate(texts)
    }
    assert set(rows(chunks_df, "doc_id", "doc_tokens")) == {
        (doc_id, len(token_ids)) for doc_id, token_ids in reconstructed.items()
    }
    for sequence_id, row in sequences.items():
        assert [*row.offsets, row.n_tokens] == [
            0,
            *accumulate(length for _, length in sorted(layout[sequence_id])),
        ]
        padding = 0 if row.n_tokens.bit_count() == 1 else 300 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * padding
    assert sum(row.n_tokens < 294 for row in sequences.values()) <= 2


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    path = tokenizer_path(WORD_BPE)
    chunks_df = pack_documents(
        documents(spark, ["a", "a", None], [7, 7, None]), path, END
    )
    assert rows(chunks_df, "doc_id", "length") == [(None, 1), (7, 2), (7, 2)]
    assert rows(assemble_sequences(chunks_df, 0), "n_tokens") == [(5,)]
    assert rows(pack_documents(documents(spark, []), path, END)) == []
    with pytest.raises(ValueError, match="positive"):
        pack_documents(documents(spark, []), path, END, capacity=0)
