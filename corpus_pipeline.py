"""Build packed training sequences from raw documents: language filtering, deduplication, PII masking, packing.

Every stage takes ``(spark, docs, sf_dir)`` and fits any state it needs on its input documents. All but the last
preserve the input columns, including extra ones. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.functions.sql import unique_column_name
from snapledger.llm.frames import intermediates_released
from snapledger.llm.language import LanguageModel, filter_by_language
from snapledger.llm.near_duplicates import drop_near_duplicates
from snapledger.llm.packing import pack_documents
from snapledger.llm.pii import extract_assigned_secrets, redact_personal_data
from snapledger.llm.queries import (
    CONTEXT_TOKENS,
    PACKING_END_ID,
    WORD_BPE,
    tokenizer_path,
)
from snapledger.sources.records import read_table
from snapledger.storage.files import Workspace

# Prose in one language scores above 0.9; an even mix of two scores about 0.5.
MIN_LANGUAGE_SCORE = 0.6


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or score below ``MIN_LANGUAGE_SCORE`` for every labelled language.

    This includes null and empty texts. Rows with a null ``lang`` are excluded from training but still scored, and
    duplicate rows are scored individually. If no labelled text contains a letter, the input is returned unfiltered.
    """
    model = LanguageModel.train(docs)
    return (
        filter_by_language(docs, model, MIN_LANGUAGE_SCORE) if model.languages else docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows are reduced to one, and a null id is kept only if its cluster has no non-null id. Texts without
    words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with type placeholders, and recompute ``n_chars`` for modified documents.

    All rows are preserved, including duplicates and rows with a null id or text.
    """
    original_hash_col = unique_column_name(docs, "_original")
    masked_df = redact_personal_data(
        docs.withColumn(original_hash_col, F.xxhash64("text")),
        extract_assigned_secrets(docs),
    )
    n_chars = F.when(
        F.xxhash64("text") != F.col(original_hash_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are packed normally.
    """
    chunks_df = pack_documents(
        docs, tokenizer_path(WORD_BPE), PACKING_END_ID, CONTEXT_TOKENS
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared workspace.

    Only the final output is retained. Intermediate outputs contain unmasked text and are deleted even if a stage fails.
    """
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, "pipeline")
    previous_stage = None
    for name, stage in STAGES:
        try:
            with intermediates_released():
                result_df = stage(spark, docs, sf_dir)
                result_df.write.parquet(workspace.path(name))
        finally:
            if previous_stage is not None:
                workspace.remove(workspace.path(previous_stage))
        docs = spark.read.schema(result_df.schema).parquet(workspace.path(name))
        previous_stage = name
    return docs
