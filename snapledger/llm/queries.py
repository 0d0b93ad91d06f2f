"""Ready-made queries over a folder that holds ``documents.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``.

Each applies one operator to a whole table. Bulky results such as ids and decoded texts are reported as digests.
Tokenizer files are looked up in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm import bpe_trie
from snapledger.llm.exact_search import exact_top_k
from snapledger.llm.frames import spool, text_or_empty
from snapledger.llm.hash_search import nearest_neighbours
from snapledger.llm.language import LanguageModel
from snapledger.llm.lexical_search import ranked_search
from snapledger.llm.mixing import Mixer, assign_cyclic_weights
from snapledger.llm.near_duplicates import near_duplicate_groups
from snapledger.llm.ngram_model import NgramModel
from snapledger.llm.packing import pack_documents
from snapledger.llm.pii import PII_FORMATS, find_personal_data
from snapledger.llm.token_counts import CountCache
from snapledger.llm.token_files import read_token_files, write_token_files
from snapledger.llm.words import word_count
from snapledger.sources.records import read_table
from snapledger.storage.files import Workspace

CONTEXT_TOKENS = 4096
WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
PACKING_END_ID, FILE_END_ID = 2, 0


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds``. False if its id is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts by kind and a digest of validated PII spans, plus all spans including discovered ones."""
    docs_with_spans = find_personal_data(read_table(spark, data_dir, "documents"))

    def format_spans_sql(kind: str, condition: str) -> str:
        filtered_sql = f"filter(spans, s -> s.kind = '{kind}' AND {condition})"
        return f"transform({filtered_sql}, s -> concat_ws(':', s.kind, s.start, s.end))"

    def concat_spans_sql(condition: str) -> str:
        return f"concat_ws(',', {', '.join(format_spans_sql(kind, condition) for kind in PII_FORMATS)})"

    counts = (
        f"bigint(size({format_spans_sql(kind, 's.validated')})) AS n_{kind}"
        for kind in PII_FORMATS
    )
    digest = f"sha2({concat_spans_sql('s.validated')}, 256) AS base_sha256"
    return docs_with_spans.selectExpr(
        "doc_id", *counts, digest, f"{concat_spans_sql('true')} AS spans"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, using a network trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(4))
    model = LanguageModel.train(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product (in 1/256 fixed point) for every 50th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th vector, excluding itself, using multi-index hashing."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(7))
    model = NgramModel.train(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.scorer.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's end-of-word BPE token count, with digests of its token ids and decoded text."""
    decoded = bpe_trie.encode_and_decode(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(WORD_BPE, tokenizer_dir),
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def cached_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte count, SentencePiece token count, and whether it exceeds the context length.

    A new cache is created unless ``cache_dir`` is given.
    """
    cache = CountCache(
        spark,
        cache_dir or Workspace(spark, "counts").root,
        tokenizer_path(PIECE_BPE, tokenizer_dir),
    )
    docs = read_table(spark, data_dir, "documents")
    docs_with_sizes = docs.select(
        "doc_id",
        "text",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
    )
    return (
        cache.count_tokens(docs_with_sizes)
        .drop("text")
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each packed piece's offsets in its document and training sequence, and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, tokenizer_path(WORD_BPE, tokenizer_dir), PACKING_END_ID, CONTEXT_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to seekable token files, then read back each document's offset, length and checksum."""
    output_dir = Workspace(spark, "tokens").root
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, tokenizer_path(BYTE_BPE, tokenizer_dir), FILE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mixture with cyclic source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    mixer = Mixer(max_epochs=3)
    doc_sizes = spool(
        docs.select(
            "doc_id", "source", word_count(text_or_empty("text")).alias("size")
        ),
        "sizes",
    )
    mixture = mixer.assign(
        doc_sizes, mixer.plan(doc_sizes, assign_cyclic_weights(doc_sizes, (1, 2, 3)))
    )
    return mixture.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return ranked_search(
        read_table(spark, data_dir, "benchmark"),
        read_table(spark, data_dir, "documents"),
        k=10,
    )
