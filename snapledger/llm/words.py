"""Word splitting and hashing for corpus statistics. Words are delimited by ASCII whitespace, with A-Z lowercased."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from snapledger.llm.arrays import sizes_to_offsets

# ASCII whitespace, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("long")


def split_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def hash_words(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's offset into it."""
    hashes_per_text = [
        np.fromiter(map(xxh3_64_intdigest, split_words(text)), np.uint64)
        for text in texts.to_pylist()
    ]
    return np.concatenate(hashes_per_text), sizes_to_offsets(
        np.array([len(hashes) for hashes in hashes_per_text])
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
