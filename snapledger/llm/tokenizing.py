"""Tokenizer loading and batch encoding, with a cache that avoids re-encoding repeated words."""

import hashlib
import json
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Any, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from xxhash import xxh32_intdigest

from snapledger.llm.arrays import ByteStringBuffer, binary_array, flatten_bytes
from snapledger.llm.runtime import cleared_once_idle, iter_slices

REMEMBERED_BYTES = 28 << 20

# Pre-tokenizer pattern for vocabularies with an end-of-word suffix. It never matches whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# SentencePiece's space marker, and the non-ASCII Unicode whitespace code points.
SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Latin, Greek and Cyrillic letters, which are classified the same way in every Unicode version.
LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x250), *range(0x391, 0x3CA), *range(0x400, 0x460)]),
    )
)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` .json or SentencePiece .model file, shipped to executors with each job."""

    is_sentencepiece: bool
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str) -> Self:
        if Path(path).suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(Path(path).suffix == ".model", Path(path).read_bytes())

    def version(self) -> str:
        """Return a digest of the file contents and the tokenizer library's name and version."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__} ".encode() + self.content
        ).hexdigest()

    def highest_id(self) -> int:
        if self.is_sentencepiece:
            return (
                len(sentencepiece.SentencePieceProcessor(model_proto=self.content)) - 1
            )
        return _max_token_id(json.loads(self.content))

    def drops_white_space(self) -> bool:
        """Return whether whitespace only delimits words, so its type and amount cannot affect the encoding."""
        return (
            not self.is_sentencepiece
            and _infer_whitespace_rule(json.loads(self.content)) == "dropped"
        )


class Cuts:
    """Rules for splitting a text into segments that encode to the same token ids as the full text.

    Splits are allowed before a space or newline that does not follow whitespace, and between a letter and ASCII
    punctuation, unless such a split occurs inside one of the ``atomic_tokens`` (strings that may encode to one token).
    """

    _AFTER_ANYTHING, _AFTER_LETTER = 1, 2

    def __init__(self, atomic_tokens: Iterable[str]):
        self._before = np.zeros(256, np.uint8)
        self._before[list(string.punctuation.encode())] = self._AFTER_LETTER
        self._before[list(b" \n")] = self._AFTER_ANYTHING
        # Classify the character before a split point by the two preceding bytes.
        self._after = np.full((256, 256), self._AFTER_ANYTHING, np.uint8)
        self._after[:, : ord(" ") + 1] = 0
        for characters, char_class in (
            (LETTERS, self._AFTER_LETTER),
            ([*map(chr, UNICODE_SPACES), SENTENCEPIECE_SPACE], 0),
        ):
            for *leading_bytes, last_byte in map(str.encode, characters):
                self._after[
                    leading_bytes[-1] if leading_bytes else slice(None), last_byte
                ] = char_class
        data, offsets = flatten_bytes(
            pa.array([token.encode() for token in atomic_tokens], pa.binary())
        )
        self._before[data[self.within(data, offsets)]] = 0

    def within(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the split points in ``data``, excluding the ``offsets`` at which its texts start."""
        is_candidate = np.append(self._before[data] > 0, False)
        is_candidate[offsets] = False
        positions = np.flatnonzero(is_candidate)
        return positions[
            self._after[data[positions - 2], data[positions - 1]]
            >= self._before[data[positions]]
        ]


class Model(Protocol):
    """A tokenizer backend that encodes strings as token ids."""

    # If None, texts are passed to the model unsplit.
    cuts: Cuts | None
    # Prefix the tokenizer adds to each non-empty text, but not to its subsequent segments.
    lead: bytes
    highest_id: int

    def __init__(self, file: TokenizerFile): ...

    def encode(self, segments: list[str]) -> Sequence[Sequence[int]]: ...


class JsonModel:
    """Backend for the ``tokenizers`` library, with special token insertion, truncation and padding disabled."""

    lead = b""

    def __init__(self, file: TokenizerFile):
        config = json.loads(file.content)
        self.cuts = (
            Cuts(token["content"] for token in config["added_tokens"])
            if _infer_whitespace_rule(config)
            else None
        )
        self.highest_id = _max_token_id(config)
        # The parsed config uses as much memory as the tokenizer, so free it before loading the tokenizer.
        del config
        self.library = tokenizers.Tokenizer.from_buffer(file.content)
        self.library.no_truncation()
        self.library.no_padding()

    def encode(self, segments: list[str]) -> Sequence[Sequence[int]]:
        return [
            self.library.encode(segment, add_special_tokens=False).ids
            for segment in segments
        ]


class PieceModel:
    """Backend for the ``sentencepiece`` library, without BOS or EOS tokens."""

    # Appending this protobuf field to a model sets ``normalizer_spec.add_dummy_prefix`` to false.
    _NO_LEAD = b"\x1a\x02\x18\x00"

    def __init__(self, file: TokenizerFile):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        self.cuts = None
        self.lead = b""
        self.highest_id = self.library.vocab_size() - 1
        probe = " \N{LATIN SMALL LIGATURE FI}  Ae\N{COMBINING ACUTE ACCENT}\t "
        if self.library.normalize(probe) == f" {probe}".replace(
            " ", SENTENCEPIECE_SPACE
        ):
            regular_ids = [
                token_id
                for token_id in range(self.library.vocab_size())
                if not self._is_reserved(token_id)
            ]
            self.cuts = Cuts(
                piece.replace(SENTENCEPIECE_SPACE, " ")
                for piece in self.library.id_to_piece(regular_ids)
            )
            self.library = sentencepiece.SentencePieceProcessor(
                model_proto=file.content + self._NO_LEAD
            )
            self.lead = b" "

    def encode(self, segments: list[str]) -> Sequence[Sequence[int]]:
        return self.library.encode(segments, num_threads=1)

    def _is_reserved(self, token_id: int) -> bool:
        return (
            self.library.is_byte(token_id)
            or self.library.is_control(token_id)
            or self.library.is_unknown(token_id)
        )


class TextEncoder:
    """A caching encoder that matches its model's output exactly but encodes each distinct word only once.

    Up to ``REMEMBERED_BYTES`` of results are cached across calls and looked up through a sorted array of hashes.
    """

    def __init__(self, model: Model):
        self._model = model
        self._id_type = np.min_scalar_type(model.highest_id)
        self._parts = ByteStringBuffer()
        self._ids = ByteStringBuffer()
        self._hashes = np.empty(0, np.uint32)
        self._entries = np.empty(0, np.int32)
        self._learn(pa.array([b""]), np.zeros(1, np.uint32))

    def __call__(self, texts: pa.BinaryArray) -> pa.ListArray:
        if self._model.lead:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, b""), b"", self._model.lead), texts, b""
            )
        data, offsets = flatten_bytes(texts)
        split_points = (
            self._model.cuts.within(data, offsets) if self._model.cuts else offsets[:0]
        )
        n_splits_before = np.searchsorted(split_points, offsets)
        segments = binary_array(
            data, np.insert(split_points.astype(np.int32), n_splits_before, offsets)
        ).dictionary_encode()
        token_ids, segment_offsets = flatten_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        text_offsets = (
            segment_offsets[n_splits_before + np.arange(len(offsets))]
            // self._id_type.itemsize
        )
        return pa.ListArray.from_arrays(
            text_offsets, token_ids.view(self._id_type).astype(np.int32)
        )

    def _ids_of(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        while self._parts.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget_newest()
        hashes = np.fromiter(
            map(xxh32_intdigest, segments.to_numpy(zero_copy_only=False)), np.uint32
        )
        hash_order = np.argsort(hashes)
        entries = np.empty(len(segments), np.int32)
        entries[hash_order] = self._entries.take(
            np.searchsorted(self._hashes, hashes[hash_order]), mode="clip"
        )
        is_miss = pc.not_equal(self._parts.take(entries), segments).to_numpy(
            zero_copy_only=False
        )
        if len(miss_indices := hash_order[is_miss[hash_order]]):
            entries[miss_indices] = self._learn(
                segments.take(miss_indices), hashes[miss_indices]
            )
        return self._ids.take(entries)

    def _learn(self, segments: pa.BinaryArray, sorted_hashes: np.ndarray) -> np.ndarray:
        token_ids = self._model.encode(
            [
                segment.decode(errors="replace")
                for segment in segments.to_numpy(zero_copy_only=False)
            ]
        )
        id_lists = pa.array(token_ids, pa.list_(pa.from_numpy_dtype(self._id_type)))
        entries = len(self._parts) + np.arange(len(segments))
        insert_positions = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, insert_positions, sorted_hashes)
        self._entries = np.insert(self._entries, insert_positions, entries)
        self._parts.extend(*flatten_bytes(segments))
        self._ids.extend(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())
        return entries

    def _forget_newest(self) -> None:
        """Evict the newest third of the cache. Frequent words appear early, so older entries are more valuable."""
        n_retained = 2 * len(self._parts) // 3
        self._hashes, self._entries = (
            self._hashes[self._entries < n_retained],
            self._entries[self._entries < n_retained],
        )
        self._parts.truncate(n_retained)
        self._ids.truncate(n_retained)


@lru_cache(maxsize=2)
def text_encoder(file: TokenizerFile, model: type[Model] | None = None) -> TextEncoder:
    """Return the per-process cached encoder for ``file``, defaulting to the backend for its format."""
    return TextEncoder(
        (model or (PieceModel if file.is_sentencepiece else JsonModel))(file)
    )


def encode_with_eos(
    batches: Iterable[pa.RecordBatch], file: TokenizerFile, end_id: int
) -> Iterator[tuple[Any, np.ndarray]]:
    """Yield each row's ``doc_id`` and its ``text`` as little-endian 32-bit token ids, with ``end_id`` appended."""
    with cleared_once_idle(text_encoder):
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for token_ids in map(text_encoder(file), iter_slices(batch["text"])):
                offsets = token_ids.offsets.to_numpy()
                ids_with_eos = np.insert(
                    token_ids.values.to_numpy().astype("<u4"), offsets[1:], end_id
                )
                for start, end in pairwise(
                    (offsets + np.arange(len(offsets))).tolist()
                ):
                    yield next(doc_ids), ids_with_eos[start:end]


def get_stage_steps(stage: dict | None) -> list[dict]:
    """Flatten the normalizer or pre-tokenizer config of a .json tokenizer into a list of steps."""
    if stage and stage["type"] == "Sequence":
        return [
            step
            for child in stage.get("normalizers", stage.get("pretokenizers"))
            for step in get_stage_steps(child)
        ]
    return [stage] if stage else []


def _max_token_id(config: dict) -> int:
    vocabulary = config["model"]["vocab"]
    token_ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max([*token_ids, *(token["id"] for token in config["added_tokens"])])


def _infer_whitespace_rule(config: dict) -> str | None:
    """Infer whether a space after a word is ``dropped`` or ``attached`` to the next word; ``None`` if unknown."""
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    if not all(
        step == collapse_whitespace or step["type"] in ("NFC", "Lowercase")
        for step in get_stage_steps(config["normalizer"])
    ):
        return None
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
        ):
            return None
    match get_stage_steps(config["pre_tokenizer"]):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return "attached"
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": pattern,
            },
            {"type": "ByteLevel"},
        ]:
            return "dropped" if pattern == {"Regex": WORD_PATTERN} else None
    return None
