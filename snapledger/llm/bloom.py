"""Log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a logarithmic level, and its key is inserted once for every level up to that one. A lookup
probes successive levels until the first miss. Levels are therefore never underestimated, and the probability of
overestimating by ``d`` decays exponentially in ``d``. The filter is blocked: all bits of an entry are in one 64-bit
word (Putze, Sanders and Singler, 2007), so a probe costs one memory access.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from snapledger.llm.words import GOLDEN_GAMMA, mix_bits

_MIN_WORDS = 8
_NUM_PATTERNS = 1 << 14
# Sized so that the arrays for one batch fit in the CPU cache.
_KEY_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class FilterEncoding:
    """Quantisation and sizing parameters for the filter.

    Counts are quantised to powers of ``base``. Each (key, level) entry sets ``hashes`` bits and adds ``bits`` bits of
    capacity. The defaults give a false positive rate of about 1 in 14 per level.
    """

    base: float = 2.0
    hashes: int = 3
    bits: float = 6.0

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return (np.searchsorted(self.least_counts, counts, "right") - 1).astype(
            np.uint8
        )

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        lower_bounds = self.least_counts
        return ((lower_bounds + np.append(lower_bounds[1:] - 1, lower_bounds[-1])) / 2)[
            levels
        ]

    @cached_property
    def least_counts(self) -> np.ndarray:
        """The minimum count for each level."""
        lower_bounds = [0, 1]
        while lower_bounds[-1] < 1 << 62 and len(lower_bounds) < 256:
            lower_bounds.append(
                max(lower_bounds[-1] + 1, math.ceil(lower_bounds[-1] * self.base))
            )
        return np.array(lower_bounds, np.float64)


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, so that sorting by key also sorts by shard."""
    return ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)


def build_shard(keys: np.ndarray, counts: np.ndarray, coding: FilterEncoding) -> bytes:
    """Build the bit array for distinct ``keys``, sized by entry count to keep the false positive rate constant."""
    levels = coding.levels(counts)
    words = np.zeros(
        max(_MIN_WORDS, math.ceil(int(levels.sum()) * coding.bits / 64)), np.uint64
    )
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            words, *_entries(keys, level, np.uint64(len(words)), coding.hashes)
        )
    return words.tobytes()


class LogFrequencyFilter:
    """A sharded filter loaded from (shard id, bit array) pairs. Shards missing from ``parts`` are treated as empty."""

    def __init__(
        self, coding: FilterEncoding, shards: int, parts: Iterable[tuple[int, bytes]]
    ):
        self._coding, self._shards = coding, shards
        self._bits, spans = bytearray(8), [(shards, 0, 1)]
        for shard_id, bits in parts:
            spans.append((shard_id, len(self._bits) // 8, len(bits) // 8))
            self._bits += bits
        self._numbers, self._starts, self._sizes = np.array(sorted(spans)).T.copy()

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated level of each key, or 0 if it is not found."""
        levels = np.zeros(len(keys), np.uint8)
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            self._probe(
                keys[start : start + _KEY_BATCH_SIZE],
                levels[start : start + _KEY_BATCH_SIZE],
            )
        return levels

    def _probe(self, keys: np.ndarray, levels: np.ndarray) -> None:
        shard_ids = get_shard_ids(keys, self._shards)
        span_indices = np.searchsorted(self._numbers, shard_ids)
        span_indices[self._numbers[span_indices] != shard_ids] = -1
        words = np.frombuffer(self._bits, np.uint64)
        active_indices = np.arange(len(keys))
        for level in range(1, len(self._coding.least_counts)):
            word_indices, masks = _entries(
                keys,
                level,
                self._sizes.take(span_indices).view(np.uint64),
                self._coding.hashes,
            )
            if not len(
                hits := np.flatnonzero(
                    words.take(self._starts.take(span_indices) + word_indices) & masks
                    == masks
                )
            ):
                break
            keys = keys.take(hits)
            span_indices = span_indices.take(hits)
            active_indices = active_indices.take(hits)
            levels[active_indices] = level


def _entries(
    keys: np.ndarray, level: int, num_words: np.ndarray, hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its shard and its bit mask at the given ``level``."""
    key_hashes = mix_bits(keys + np.full(1, level, np.uint64) * GOLDEN_GAMMA)
    return ((key_hashes >> 32) * num_words >> 32).view(np.int64), _build_bit_patterns(
        hashes
    ).take(key_hashes.view(np.int64) & _NUM_PATTERNS - 1)


@cache
def _build_bit_patterns(hashes: int) -> np.ndarray:
    random_values = mix_bits(
        np.arange(64 * _NUM_PATTERNS, dtype=np.uint64) * GOLDEN_GAMMA
    ).reshape(_NUM_PATTERNS, 64)
    return (
        np.packbits(
            random_values <= np.sort(random_values)[:, hashes - 1, None], axis=1
        )
        .view(np.uint64)
        .ravel()
    )
