"""Trie-based byte-pair encoding (BPE) and decoding.

The encoding of a word prefix is its *last token* appended to the encoding of the text before that token. The last
token of a prefix can be derived from those of the shorter prefixes. A depth-first traversal of the trie of a batch's
distinct words therefore computes one state per trie node, regardless of how many words share the node.
"""

import json
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.llm.arrays import sizes_to_offsets
from snapledger.llm.frames import column, utf8, expand_struct
from snapledger.llm.runtime import map_slices
from snapledger.llm.tokenizing import (
    JsonModel,
    TokenizerFile,
    get_stage_steps,
    text_encoder,
)

WORDS_PER_TRIE = 10_000

_NO_TOKEN = -1
_WORD = ""


def encode(
    docs: DataFrame, tokenizer_path: str, text: str = "text", into: str = "token_ids"
) -> DataFrame:
    """Add a column of token ids for each full text, matching the ``tokenizers`` library with no special tokens added.

    The file must contain a byte-level BPE model, with or without an end-of-word suffix. Special tokens that appear in
    the text are mapped to their ids. Null or empty text produces no ids. All rows are preserved, including duplicates,
    and an existing column named ``into`` is overwritten. No shuffle is required.
    """
    file = _read_byte_level_bpe(tokenizer_path)

    def encode_batch(texts: pa.BinaryArray) -> pa.ListArray:
        return text_encoder(file, TrieModel)(texts)

    return docs.withColumn(
        into, map_slices(docs.sparkSession, encode_batch, utf8(text), "array<int>")
    )


def decode(
    df: DataFrame, tokenizer_path: str, ids: str = "token_ids", into: str = "decoded"
) -> DataFrame:
    """Add a column of decoded text for each id array, matching the ``tokenizers`` library with special tokens included.

    If the file defines no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null array
    decodes to an empty string. An existing column named ``into`` is overwritten.
    """
    file = _read_byte_level_bpe(tokenizer_path)
    id_arrays = F.coalesce(column(ids).cast("array<int>"), F.array().cast("array<int>"))
    return df.withColumn(
        into,
        map_slices(
            df.sparkSession,
            lambda batch: _get_decoder(file)(batch),
            id_arrays,
            "string",
        ),
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` (see :func:`encode`) and ``decoded`` (see :func:`decode`) using one Python worker per task."""
    file = _read_byte_level_bpe(tokenizer_path)

    def round_trip_batch(texts: pa.BinaryArray) -> pa.StructArray:
        ids = text_encoder(file, TrieModel)(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_decoder(file)(ids)], ["token_ids", "decoded"]
        )

    return expand_struct(
        docs,
        map_slices(
            docs.sparkSession,
            round_trip_batch,
            utf8(text),
            "token_ids array<int>, decoded string",
        ),
    )


class MergeRules:
    """BPE merge rules, indexed for extending an encoding one symbol at a time."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Iterable[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        vocab_size = max(vocabulary.values()) + 1
        self._vocabulary = vocabulary
        self._word_end = end_of_word_suffix
        self._rank = [-1] * vocab_size
        self._right = [_NO_TOKEN] * vocab_size
        self._symbols = [1] * vocab_size
        self._joins: dict[int, dict[int, int]] = {}
        seen_tokens = set()
        for rank, (first, second) in enumerate(merges):
            left = vocabulary[first]
            right = vocabulary[second]
            token = vocabulary[first + second]
            if token in seen_tokens:
                raise ValueError(
                    f"{first + second!r} must come from one merge, ahead of the merges that use it"
                )
            seen_tokens.update((left, right, token))
            self._rank[token], self._right[token] = rank, right
            self._symbols[token] = self._symbols[left] + self._symbols[right]
            self._joins.setdefault(right, {})[left] = token

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids for each distinct non-empty word."""
        encodings = {}
        last_tokens = [_NO_TOKEN]
        stack = [iter(self._trie(words).items())]
        while stack:
            for symbol, child in stack[-1]:
                if symbol == _WORD:
                    encodings[child] = self._read_back(last_tokens)
                else:
                    last_tokens.append(
                        self._extend(last_tokens, self._vocabulary[symbol])
                    )
                    stack.append(iter(child.items()))
                    break
            else:
                stack.pop()
                last_tokens.pop()
        return encodings

    def _trie(self, words: Iterable[str]) -> dict:
        root: dict = {}
        for word in words:
            node = root
            for symbol in word[:-1]:
                node = node.setdefault(symbol, {})
            node.setdefault(word[-1] + self._word_end, {})[_WORD] = word
        return root

    def _extend(self, last_tokens: list[int], token: int) -> int:
        """Return the last token of the encoding after appending the single-symbol ``token``.

        ``last_tokens[n]`` is the last token of the first n symbols. As the preceding symbols are merged, the left
        neighbour of ``token`` moves up the right spine of their last token's merge tree. ``token`` merges with the
        first such neighbour for which a rule applies before that neighbour is itself merged to the left.
        """
        rank, right = self._rank, self._right
        while merges_by_left := self._joins.get(token):
            neighbour = last_tokens[-self._symbols[token]]
            rank_limit = len(rank)
            merged_token = _NO_TOKEN
            while neighbour != _NO_TOKEN:
                if (
                    neighbour in merges_by_left
                    and rank[merges_by_left[neighbour]] < rank_limit
                ):
                    merged_token = merges_by_left[neighbour]
                neighbour, rank_limit = right[neighbour], rank[neighbour]
            if merged_token == _NO_TOKEN:
                break
            token = merged_token
        return token

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end:
            ids.append(last_tokens[end])
            end -= self._symbols[ids[-1]]
        return ids[::-1]


class TrieModel(JsonModel):
    """Encoder using :class:`MergeRules`. The library only normalises and pre-tokenises, so its Unicode tables apply."""

    def __init__(self, file: TokenizerFile):
        super().__init__(file)
        config = json.loads(file.content)
        model = config["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeRules(
            model["vocab"], pairs, model.get("end_of_word_suffix") or ""
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})")
        self._normalizer, self._pre_tokenizer = (
            self.library.normalizer,
            self.library.pre_tokenizer,
        )

    def encode(self, texts: list[str]) -> Sequence[Sequence[int]]:
        word_lists = [self._words(text) for text in texts]
        encodings = {token: [token] for token in self._added.values()}
        # Sort before batching so that words with a common prefix tend to share a trie.
        for batch in batched(
            sorted({word for words in word_lists for word in words} - encodings.keys()),
            WORDS_PER_TRIE,
        ):
            encodings |= self._merges.encode_words(batch)
        return [
            [token for word in words for token in encodings[word]]
            for words in word_lists
        ]

    def _words(self, text: str) -> list[str | int]:
        """Pre-tokenise text into byte-level words, replacing added tokens with their ids."""
        words: list[str | int] = []
        for segment in self._around_added.split(text):
            if segment in self._added:
                words.append(self._added[segment])
            else:
                normalized = (
                    segment
                    if self._normalizer is None
                    else self._normalizer.normalize_str(segment)
                )
                words.extend(
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )
        return words


class _Decoder:
    def __init__(self, file: TokenizerFile):
        config = json.loads(file.content)
        self._byte_level = config["decoder"] is not None
        symbol_to_byte = _build_symbol_to_byte_map()
        id_to_bytes = {
            token_id: (
                token.translate(symbol_to_byte).encode("latin-1")
                if self._byte_level
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # The entry after the highest id is a null sentinel for all out-of-range ids.
        self._spelling = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def __call__(self, id_arrays: pa.ListArray) -> pa.StringArray:
        ids = id_arrays.flatten().fill_null(_NO_TOKEN).to_numpy().view("uint32")
        tokens = self._spelling.take(ids.clip(max=len(self._spelling) - 1))
        offsets = sizes_to_offsets(pc.list_value_length(id_arrays).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), b"" if self._byte_level else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


@lru_cache(maxsize=2)
def _get_decoder(file: TokenizerFile) -> _Decoder:
    return _Decoder(file)


def _build_symbol_to_byte_map() -> dict[int, int]:
    """Map code points from 256 up to the space and non-printable bytes they encode. Other bytes encode themselves."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(escaped_bytes, start=256))


def _read_byte_level_bpe(path: str) -> TokenizerFile:
    file = TokenizerFile.read(path)
    if file.is_sentencepiece:
        raise ValueError("the trie encoder needs a .json tokenizer")
    config = json.loads(file.content)
    model = config["model"]
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "symbols other than bytes": "ByteLevel"
        not in (step["type"] for step in get_stage_steps(config["pre_tokenizer"])),
        "a decoder other than ByteLevel": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
        "added tokens that are not matched literally": any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or (token["normalized"] and config["normalizer"])
            for token in config["added_tokens"]
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"the trie encoder does not support {', '.join(found)}")
    return file
