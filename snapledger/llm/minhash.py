"""Word shingling and MinHash signatures for near-duplicate detection."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from snapledger.llm.arrays import list_array, sizes_to_offsets, concat_ranges
from snapledger.llm.words import GOLDEN_GAMMA, hash_words, mix_bits, split_words

SKETCH_WORDS = 16
SIGNATURE_COLUMNS = "size long, digest binary, halves array<long>, sketch array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent``. A text with fewer words forms a single shingle.

    Each text gets ``halves`` half-keys, each combining ``hashes_per_half`` minhashes, and every pair of half-keys is
    the key of one LSH table. The defaults give 190 tables of four minhashes from 40 minhashes instead of 760.
    """

    percent: int = 75
    words: int = 5
    halves: int = 20
    hashes_per_half: int = 2

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.halves < 2
            or min(self.words, self.hashes_per_half) < 1
        ):
            raise ValueError(f"{self} is out of range")

    def miss_probability(self, jaccard: float) -> float:
        """Return the false negative probability: the chance that two texts share no LSH table key.

        With the defaults, this is 2 in a million at a similarity of 0.75, and far lower above it.
        """
        collision_prob = jaccard**self.hashes_per_half
        return (1 - collision_prob) ** (self.halves - 1) * (
            1 - collision_prob + self.halves * collision_prob
        )

    def links(self, left_text: bytes, right_text: bytes) -> bool:
        """Check whether two texts meet the Jaccard threshold, comparing their exact shingle sets rather than hashes."""
        left = self._shingles(left_text)
        right = self._shingles(right_text)
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def hashed_sets(self, texts: pa.BinaryArray) -> pa.ListArray:
        hashes, offsets = self._hashed_sets(texts)
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    def signatures(self, texts: pa.BinaryArray) -> pa.StructArray:
        """Compute each text's shingle set ``size`` and ``digest``, half-keys (``halves``) and parity ``sketch``.

        Each shingle flips one bit of the sketch, so the Hamming distance between two sketches is a lower bound on the
        size of the sets' symmetric difference.
        """
        hashes, offsets = self._hashed_sets(texts)
        sizes, bits = np.diff(offsets), 64 * SKETCH_WORDS
        digests = pa.array(
            [xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)]
        )
        bit_indices = (
            np.repeat(np.arange(len(texts)) * bits, sizes)
            + (hashes >> 32).view(np.int64) % bits
        )
        parities = (
            np.bincount(bit_indices, minlength=len(texts) * bits).astype(np.uint8) & 1
        )
        sketches = (
            np.packbits(parities).view(np.int64).reshape(len(texts), SKETCH_WORDS)
        )
        half_keys = np.zeros((len(texts), self.halves), np.int64)
        half_keys[sizes > 0] = self._half_keys(
            hashes.astype(np.uint32), offsets[:-1][sizes > 0]
        ).T
        fields = [sizes, digests, list_array(half_keys), list_array(sketches)]
        return pa.StructArray.from_arrays(
            fields, ["size", "digest", "halves", "sketch"]
        )

    def _half_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        seeds = mix_bits(
            np.arange(1, self.halves * self.hashes_per_half + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        keys = np.repeat(seeds[: self.halves, None], len(starts), axis=1)
        for hash_index, (mask, multiplier) in enumerate(
            seeds.view(np.uint32).reshape(-1, 2)
        ):
            key = keys[hash_index // self.hashes_per_half]
            key[:] = mix_bits(
                key + np.minimum.reduceat((shingles ^ mask) * (multiplier | 1), starts)
            )
        return keys.view(np.int64)

    def _hashed_sets(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes as a flat array with per-text offsets."""
        word_hashes, word_offsets = hash_words(texts)
        lengths = np.diff(word_offsets)
        padding = self.words - 1
        # Zero-pad the end of each text so that a short text still forms its own shingle.
        word_hashes = np.insert(word_hashes, word_offsets[1:].repeat(padding), 0)
        hashes = np.zeros(len(word_hashes) - padding, np.uint64)
        for position in range(self.words):
            hashes = mix_bits(hashes + word_hashes[position : position + len(hashes)])
        counts = np.where(lengths > 0, np.maximum(lengths - padding, 1), 0)
        hashes = hashes[concat_ranges(sizes_to_offsets(lengths + padding)[:-1], counts)]
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = split_words(text)
        return set(
            zip(
                *(words[position:] for position in range(min(self.words, len(words)))),
                strict=False,
            )
        )
