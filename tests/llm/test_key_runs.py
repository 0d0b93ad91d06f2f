"""Round-trip tests for encoding keys and values into sorted runs of any length."""

import numpy as np
import pyarrow as pa
import pytest

from snapledger.llm.bloom import get_shard_ids
from snapledger.llm.key_runs import decode_runs, merge_runs, encode_runs


def generate_key_counts(size: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    keys, counts = (
        rng.integers(1 << bits, size=size, dtype=np.uint64) for bits in (64, 40)
    )
    return np.stack([np.sort(keys), counts])


@pytest.mark.parametrize(
    ("shards", "compressed"), [(1, True), (10, True), (500, False), (25_000_000, False)]
)
def test_round_trip_for_any_shard_count(shards, compressed):
    key_counts = generate_key_counts(2000, seed=1)
    shard_ids = get_shard_ids(key_counts[0], shards)
    runs = pa.table(encode_runs("shard", shard_ids, *key_counts))
    assert set(runs["compressed"].to_pylist()) == {compressed}
    decoded, run_indices = decode_runs(runs, values=1)
    assert np.array_equal(decoded, key_counts)
    assert np.array_equal(runs["shard"].to_numpy()[run_indices], shard_ids)


def test_merges_long_and_short_runs_from_multiple_senders():
    inputs = [
        generate_key_counts(size, seed) for seed, size in enumerate([300, 1, 0, 64, 63])
    ]
    batches = [
        encode_runs("sender", np.full(key_counts.shape[1], sender), *key_counts)
        for sender, key_counts in enumerate(inputs)
    ]
    runs = pa.Table.from_batches(batches)
    all_key_counts = np.hstack(inputs)
    assert np.array_equal(
        merge_runs(runs, values=1), all_key_counts[:, np.argsort(all_key_counts[0])]
    )
    decoded, run_indices = decode_runs(runs, values=1)
    for sender, key_counts in enumerate(inputs):
        assert np.array_equal(
            decoded[:, runs["sender"].to_numpy()[run_indices] == sender], key_counts
        )


def test_empty_input_produces_no_runs():
    runs = pa.table(
        encode_runs("shard", np.empty(0, np.int64), *generate_key_counts(0, seed=1))
    )
    assert len(runs) == 0
    assert merge_runs(runs, values=1).shape == (2, 0)
