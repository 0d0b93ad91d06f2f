"""Token counting with a cache keyed by content digest and tokenizer digest."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.functions.sql import unique_column_name
from snapledger.llm.frames import text_or_empty, utf8
from snapledger.llm.runtime import map_slices
from snapledger.llm.tokenizing import TokenizerFile, text_encoder
from snapledger.operators.skew import join_lookup
from snapledger.session import freeze
from snapledger.storage.files import FileSystem

BROADCAST_DIGESTS = 100_000


class CountCache:
    """Token count cache for one tokenizer, stored in a folder that multiple tokenizers and corpora can share.

    The folder is an append-only Parquet table partitioned by ``tokenizer``, a digest of the tokenizer file and library
    version. A failed job leaves either correct rows or none, and duplicate entries are harmless. Only one job should
    append at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_path: str):
        self._spark = spark
        self._file = TokenizerFile.read(tokenizer_path)
        fs = FileSystem(spark, folder)
        self._path = f"{fs.root}/tokenizer={self._file.version()}"
        fs.make_folder(self._path)

    def entries(self) -> DataFrame:
        """Return the cache entries as ``digest`` and ``n_tokens``."""
        return self._spark.read.schema("digest binary, n_tokens long").parquet(
            self._path
        )

    def count_tokens(
        self,
        docs: DataFrame,
        text_column: str = "text",
        output_column: str = "n_tokens",
    ) -> DataFrame:
        """Add the token count of each full text, excluding BOS, EOS and other added special tokens.

        Cache misses are encoded and appended first. Null or empty texts have zero tokens. All rows are preserved,
        including duplicates, and ``output_column`` is overwritten if it already exists.
        """
        self.add_misses(docs, text_column)
        join_key = unique_column_name(docs, "_digest")
        count_column = unique_column_name(docs, "_count")
        counts = (
            self.entries()
            .groupBy(F.col("digest").alias(join_key))
            .agg(F.max("n_tokens").alias(count_column))
        )
        joined = join_lookup(
            docs.withColumn(join_key, _digest(self._normalised(text_column))),
            counts,
            [join_key],
        )
        return joined.withColumn(output_column, F.col(count_column)).drop(
            join_key, count_column
        )

    def add_misses(self, docs: DataFrame, text_column: str = "text") -> int:
        """Encode each distinct uncached text, store its token count, and return the number of cache misses.

        Finding the misses shuffles only digests. Up to ``BROADCAST_DIGESTS`` misses are broadcast to filter the texts
        map-side; above that, the texts are shuffled once. Each task deduplicates its rows before a shuffle.
        """
        content = self._normalised(text_column)
        texts = docs.select(_digest(content).alias("digest"), content.alias("text"))
        # An anti join would be pushed below the aggregate and shuffle every duplicate of a frequent text.
        joined = (
            texts.select("digest").distinct().join(self.entries(), "digest", "left")
        )
        missing_digests = freeze(joined.filter("n_tokens IS NULL").select("digest"))
        if not (n_misses := missing_digests.count()):
            return 0
        if n_misses <= BROADCAST_DIGESTS:
            uncached = _deduplicate_by_digest(
                texts.join(F.broadcast(missing_digests), "digest", "left_semi")
            )
        else:
            uncached = _deduplicate_by_digest(texts).join(missing_digests, "digest")
        file = self._file

        def count_batch_tokens(batch: pa.BinaryArray) -> pa.Array:
            return pc.list_value_length(text_encoder(file)(batch)).cast(pa.int64())

        counts = uncached.select(
            "digest",
            map_slices(self._spark, count_batch_tokens, utf8("text"), "long").alias(
                "n_tokens"
            ),
        )
        counts.write.mode("append").parquet(self._path)
        return n_misses

    def _normalised(self, text_column: str) -> Column:
        """Normalize whitespace if the tokenizer ignores it, so that more texts share a cache entry."""
        if self._file.drops_white_space():
            return F.trim(
                F.regexp_replace(
                    text_or_empty(text_column), r"[ \t-\r]{2,}|[\t-\r]", " "
                )
            )
        return text_or_empty(text_column)


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _deduplicate_by_digest(texts: DataFrame) -> DataFrame:
    return texts.groupBy("digest").agg(F.first("text").alias("text"))
