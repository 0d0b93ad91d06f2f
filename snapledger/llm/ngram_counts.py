"""N-gram key hashing and in-memory count lookups over a subset of a model's shards.

A text is tokenised into its words (see :mod:`snapledger.llm.words`) plus one end token. Words and n-grams are keyed by
63-bit hashes, which are range-partitioned into shards. Each shard stores its part of the Bloom filter and its exact
unigram counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from snapledger.llm.arrays import find_run_boundaries
from snapledger.llm.bloom import FilterEncoding, LogFrequencyFilter, get_shard_ids
from snapledger.llm.key_runs import encode_runs
from snapledger.llm.words import GOLDEN_GAMMA, hash_words, mix_bits

# Maximum number of repeated n-grams that a task buffers for map-side aggregation and emits only when it finishes.
CARRIED_KEYS = 1 << 19

# The lowest bit of a key flags unigrams. The start-of-text marker is context only and does not count as a token.
_TOKEN_BIT = np.uint64(1)
_START, _END = mix_bits(np.array([1, 2], np.uint64)) & ~_TOKEN_BIT | np.array(
    [0, 1], np.uint64
)
# Sentinel that keeps binary searches over sorted keys in bounds. It is not a real key.
_UINT64_MAX = np.iinfo(np.uint64).max


def is_token(keys: np.ndarray) -> np.ndarray:
    return keys & _TOKEN_BIT != 0


@dataclass(frozen=True)
class KeySpace:
    """Hash keys for n-grams of up to ``order`` tokens, partitioned into ``shards`` ranges."""

    order: int
    shards: int

    def keys(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram key matrix and the text offsets.

        Row ``n - 1`` holds the key of the n-gram ending at each position. Each text begins with a start marker.
        """
        word_hashes, word_offsets = hash_words(texts)
        offsets = word_offsets + 2 * np.arange(len(word_offsets))
        keys = np.empty((self.order, offsets[-1]), np.uint64)
        keys[0] = np.insert(
            word_hashes | _TOKEN_BIT,
            word_offsets.repeat(2)[1:-1],
            np.tile([_START, _END], len(texts)),
        )
        for lower_order, higher_order in pairwise(keys):
            context = np.roll(lower_order, 1)
            context[offsets[:-1]] = lower_order[0]
            higher_order[:] = mix_bits(context * GOLDEN_GAMMA + keys[0]) & ~_TOKEN_BIT
        return keys, offsets

    def runs(self, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
        """Encode sorted keys and their values as one run per shard."""
        return encode_runs("shard", get_shard_ids(keys, self.shards), keys, *values)

    def counted(self, slices: Iterable[pa.BinaryArray]) -> Iterator[pa.RecordBatch]:
        """Yield a task's n-gram counts as :meth:`runs`. Frequent keys are aggregated across slices and emitted once."""
        buffered = np.empty(0, np.uint64), np.empty(0, np.int64)
        for texts in slices:
            keys, counts = map(
                np.concatenate,
                zip(buffered, np.unique(self.keys(texts)[0], return_counts=True)),
            )
            sort_indices = np.argsort(keys, kind="stable")
            keys, counts = sum_counts_by_key(keys[sort_indices], counts[sort_indices])
            should_buffer = counts > (
                np.partition(counts, -CARRIED_KEYS)[-CARRIED_KEYS]
                if len(keys) > CARRIED_KEYS
                else 1
            )
            buffered = keys[should_buffer], counts[should_buffer]
            yield self.runs(keys[~should_buffer], counts[~should_buffer])
        yield self.runs(*buffered)


def sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their summed counts. ``keys`` must be sorted."""
    run_starts = find_run_boundaries(keys)[:-1]
    return keys[run_starts], np.add.reduceat(counts, run_starts)


class ShardCounts:
    """Counts for a subset of a model's shards, loaded from rows with ``shard``, ``bits`` and ``tokens`` fields."""

    def __init__(self, coding: FilterEncoding, shards: int, rows: Iterable):
        unigrams_by_shard = {shards: np.array([[_UINT64_MAX], [0]], np.uint64)}

        def load_shards() -> Iterator[tuple[int, bytes]]:
            for row in rows:
                unigrams_by_shard[row["shard"]] = np.frombuffer(
                    row["tokens"], np.uint64
                ).reshape(2, -1)
                yield row["shard"], row["bits"]

        self._filter = LogFrequencyFilter(coding, shards, load_shards())
        self._tokens, counts = (
            np.concatenate(
                [unigrams_by_shard[shard][row] for shard in sorted(unigrams_by_shard)]
            )
            for row in range(2)
        )
        self._counts = counts.astype(np.min_scalar_type(counts.max()))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's filter level and, for unigrams, its exact count. Keys in other shards get zeros."""
        exact_counts = np.zeros(len(keys), np.uint64)
        unigram_indices = np.flatnonzero(is_token(keys))
        positions = np.searchsorted(self._tokens, keys[unigram_indices])
        exact_counts[unigram_indices] = self._counts[positions] * (
            self._tokens[positions] == keys[unigram_indices]
        )
        return self._filter.levels(keys), exact_counts


class BroadcastCounts:
    """The broadcast part of a model: its first ``held`` shards, plus lookup results for other ``frequent`` keys."""

    def __init__(self, counts: ShardCounts, shards: int, held: int, frequent: pa.Table):
        self._counts = counts
        self._shards = shards
        self._held = held
        keys = frequent["key"].to_numpy().view(np.uint64)
        sort_indices = np.argsort(keys)
        self._keys = np.append(keys[sort_indices], np.uint64(_UINT64_MAX))
        self._levels = frequent["level"].to_numpy()[sort_indices]
        self._exact = (frequent["count"].to_numpy() * is_token(keys))[sort_indices]

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the sorted keys that are missing from the broadcast and need a shard lookup."""
        remote_start, _, is_frequent = self._beyond(keys)
        return remote_start + np.flatnonzero(~is_frequent)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted keys as in :meth:`ShardCounts.look_up`. Keys reported by :meth:`lacks` get zeros."""
        remote_start, positions, is_frequent = self._beyond(keys)
        levels, exact_counts = (
            np.pad(local_values, (0, len(keys) - remote_start))
            for local_values in self._counts.look_up(keys[:remote_start])
        )
        levels[remote_start:][is_frequent] = self._levels[positions[is_frequent]]
        exact_counts[remote_start:][is_frequent] = self._exact[positions[is_frequent]]
        return levels, exact_counts

    def _beyond(self, keys: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        """Locate the keys that fall outside the broadcast shards.

        Returns the index where they start, their search positions in the frequent keys, and a mask of those found.
        """
        remote_start = np.searchsorted(get_shard_ids(keys, self._shards), self._held)
        positions = np.searchsorted(self._keys, keys[remote_start:])
        return remote_start, positions, self._keys[positions] == keys[remote_start:]
