"""Test the trie encoder, word cache and token count cache against the reference tokenizer libraries."""

import json
from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapledger.llm import bpe_trie
from snapledger.llm.bpe_trie import MergeRules, TrieModel
from snapledger.llm.queries import BYTE_BPE, PIECE_BPE, WORD_BPE, tokenizer_path
from snapledger.llm.token_counts import CountCache
from snapledger.llm.tokenizing import (
    JsonModel,
    TextEncoder,
    TokenizerFile,
    text_encoder,
)
from snapledger.session import create_small_df
from tests.compare import rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_preserved_columns,
    with_conflicting_columns,
)

LONG_TEXTS = [generate_text(Random(1), 60_000), "ab" * 20_000]
FRAGMENTS = [*" \n\t,.'|<>aZé1ß", "  ", "'s", "the", "<|endoftext|>", "<s>"]
FRAGMENTS += map(chr, (0x85, 0xA0, 0x301, 0x2003, 0x2581))


@cache
def library(name: str) -> Tokenizer | SentencePieceProcessor:
    path = tokenizer_path(name)
    return (
        SentencePieceProcessor(model_file=path)
        if name == PIECE_BPE
        else Tokenizer.from_file(path)
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    if name == PIECE_BPE:
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


def to_binary_array(texts: list[str]) -> pa.BinaryArray:
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.mark.parametrize(
    ("name", "model"),
    [
        (WORD_BPE, None),
        (BYTE_BPE, None),
        (PIECE_BPE, None),
        (WORD_BPE, TrieModel),
        (BYTE_BPE, TrieModel),
    ],
)
def test_per_word_encoding_matches_full_text_reference(name, model):
    encoder = text_encoder(TokenizerFile.read(tokenizer_path(name)), model)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_matches_reference(texts: list[str]) -> None:
        assert encoder(to_binary_array(texts)).to_pylist() == [
            reference_token_ids(name, text) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_rank_based_bpe_for_random_merge_rules(seed):
    rng, tokens, rules = Random(seed), ["a", "b"], []
    while len(rules) < 25:
        if (
            "".join(pair := tuple(rng.choices(tokens, k=2))) not in tokens
            and len("".join(pair)) < 7
        ):
            rules.append(pair)
            tokens.append("".join(pair))

    def encode_by_rank(word: str) -> list[int]:
        symbols = list(word)
        while candidates := [
            (rules.index(pair), pos)
            for pos, pair in enumerate(zip(symbols, symbols[1:]))
            if pair in rules
        ]:
            pos = min(candidates)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [tokens.index(symbol) for symbol in symbols]

    words = {"".join(rng.choices("aab", k=rng.randint(1, 14))) for _ in range(200)}
    merges = MergeRules(
        {token: token_id for token_id, token in enumerate(tokens)}, rules
    )
    assert merges.encode_words(words) == {word: encode_by_rank(word) for word in words}


def test_shared_prefix_is_encoded_once(monkeypatch):
    merges = MergeRules({"a": 0, "b": 1, "ab": 2}, [("a", "b")])
    extend_calls = []
    original_extend = merges._extend
    monkeypatch.setattr(
        merges,
        "_extend",
        lambda *args: extend_calls.append(1) or original_extend(*args),
    )
    assert merges.encode_words(["abab", "ababa", "ababb"]) == {
        "abab": [2, 2],
        "ababa": [2, 2, 0],
        "ababb": [2, 2, 1],
    }
    assert len(extend_calls) == 6


def test_encoding_is_unaffected_by_full_word_cache_and_hash_collisions(monkeypatch):
    monkeypatch.setattr("snapledger.llm.tokenizing.REMEMBERED_BYTES", 2000)
    monkeypatch.setattr("snapledger.llm.tokenizing.xxh32_intdigest", len)
    encoder = TextEncoder(JsonModel(TokenizerFile.read(tokenizer_path(BYTE_BPE))))
    rng = Random(2)
    for text in (generate_text(rng, 100) for _ in range(10)):
        assert encoder(to_binary_array([text])).to_pylist() == [
            reference_token_ids(BYTE_BPE, text)
        ]


def test_unknown_tokenizer_config_falls_back_to_full_text_encoding():
    config = json.loads(TokenizerFile.read(tokenizer_path(BYTE_BPE)).content)
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    encoder = text_encoder(TokenizerFile(False, json.dumps(config).encode()))
    assert encoder(to_binary_array(["a b"])).to_pylist() == [
        reference_token_ids(BYTE_BPE, "c")
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_reference_for_edge_case_and_long_texts(spark, name):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    path = tokenizer_path(name)
    result_df = bpe_trie.decode(
        bpe_trie.encode(
            with_conflicting_columns(documents(spark, texts)).coalesce(2), path
        ),
        path,
    )
    expected = [reference_token_ids(name, text) for text in texts]
    assert rows(result_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, ids, library(name).decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(expected)
    ]
    assert get_preserved_columns(result_df) == set(CONFLICTING_COLUMNS) - {"token_ids"}
    single_pass_df = bpe_trie.encode_and_decode(
        with_conflicting_columns(documents(spark, texts)).coalesce(2), path
    )
    assert rows(single_pass_df, "doc_id", "token_ids", "decoded") == rows(
        result_df, "doc_id", "token_ids", "decoded"
    )
    assert rows(bpe_trie.encode_and_decode(documents(spark, []), path)) == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_char_id = reference_token_ids(BYTE_BPE, "\N{GRINNING FACE}")[0]
    edge_cases = [(0, None), (1, [64, None, -5, 99_999, 65]), (2, [partial_char_id])]
    tokens_df = create_small_df(spark, edge_cases, "n int, token_ids array<int>")
    decoded_df = bpe_trie.decode(tokens_df.coalesce(1), tokenizer_path(BYTE_BPE))
    assert rows(decoded_df, "n", "decoded") == [
        (0, ""),
        (1, "ab"),
        (2, "\N{REPLACEMENT CHARACTER}"),
    ]


def test_rejects_unsupported_tokenizer_before_any_job_runs(spark):
    with pytest.raises(ValueError, match="needs a .json"):
        bpe_trie.encode(documents(spark, []), tokenizer_path(PIECE_BPE))


@pytest.mark.parametrize(
    ("name", "broadcast_digests"), [(PIECE_BPE, 0), (PIECE_BPE, 1000), (WORD_BPE, 1000)]
)
def test_counts_tokens_for_edge_case_long_and_duplicate_rows(
    spark, workspace, monkeypatch, name, broadcast_digests
):
    monkeypatch.setattr(
        "snapledger.llm.token_counts.BROADCAST_DIGESTS", broadcast_digests
    )
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    counts_df = CountCache(spark, workspace.root, tokenizer_path(name)).count_tokens(
        with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    )
    expected = sorted(
        (text or "", len(reference_token_ids(name, text))) for text in texts
    )
    assert rows(counts_df, "coalesce(text, '')", "n_tokens") == expected
    assert get_preserved_columns(counts_df) == set(CONFLICTING_COLUMNS) - {"n_tokens"}


def test_encodes_only_distinct_cache_misses_per_tokenizer(spark, workspace):
    def populate_cache(name: str, texts: list[str | None]) -> int:
        return CountCache(spark, workspace.root, tokenizer_path(name)).add_misses(
            documents(spark, texts)
        )

    assert populate_cache(PIECE_BPE, ["a b", "a b", " a\n b", None, ""]) == 3
    assert populate_cache(PIECE_BPE, ["a b", "new", "new"]) == 1
    assert populate_cache(PIECE_BPE, ["new"]) == 0
    assert populate_cache(WORD_BPE, ["a b", " a\n b"]) == 1
    assert spark.read.parquet(workspace.root).count() == 5


def test_reuses_cached_counts_even_with_duplicate_entries(spark, workspace):
    path = tokenizer_path(PIECE_BPE)
    cache_entries_df = spark.range(2).selectExpr(
        "unhex(sha2('word', 256)) AS digest", "777L AS n_tokens"
    )
    cache_entries_df.write.parquet(
        workspace.path(f"tokenizer={TokenizerFile.read(path).version()}")
    )
    count_cache = CountCache(spark, workspace.root, path)
    assert rows(count_cache.count_tokens(documents(spark, ["word"]))) == [
        (0, "word", 777)
    ]
    assert rows(count_cache.count_tokens(documents(spark, []))) == []
