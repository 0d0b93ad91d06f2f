"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

The filter grows with the corpus, but the broadcast size must stay bounded. Workers receive as much of the model as
fits in a fixed byte budget and probe it locally. Only rare keys in the remaining shards are shuffled for lookup.
Scores do not depend on how much is broadcast. Exact unigram counts provide an add-one smoothed baseline.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs, unique_column_name
from snapledger.llm.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    find_run_boundaries,
)
from snapledger.llm.bloom import FilterEncoding, LogFrequencyFilter, build_shard
from snapledger.llm.frames import spool, utf8, expand_struct
from snapledger.llm.key_runs import RUN_COLUMNS, decode_runs, merge_runs
from snapledger.llm.ngram_counts import (
    BroadcastCounts,
    KeySpace,
    ShardCounts,
    sum_counts_by_key,
    is_token,
)
from snapledger.llm.runtime import (
    iter_coalesced_slices,
    map_slices,
    prepare_workers,
    iter_slices,
)
from snapledger.operators.skew import join_lookup
from snapledger.session import temporarily, union_all

BROADCAST_BYTES = 192 << 20
# Bytes of text per model shard, per pre-aggregated run of counts, and per batch of probes.
SHARD_TEXT_BYTES = 4 << 20
COUNTING_BYTES = 6 << 20
SCORING_BYTES = 2 << 20
# Minimum count for a key's lookup result to be broadcast without its shard, and the size of that result in bytes.
FREQUENT_COUNT, _ANSWER_BYTES = 16, 17
# Number of passes that shard lookups are split into, to reduce the peak disk usage of the shuffled keys.
PROBE_WAVES = 2

_SHARDS_SCHEMA = """
    shard long, bits binary, tokens binary, frequent array<struct<key long, count long, level short>>,
    total long, kinds long, bytes long
"""
_LOOKUP_RESULTS_SCHEMA = "block long, shard long, levels binary, counts array<long>"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps sorted keys to their filter levels and, for unigrams, their exact counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Scorer:
    """Scoring logic and model parameters, excluding the shard data.

    ``P(w | h) = (c(h w) + prior * P(w | h without its first word)) / (c(h) + prior)``, down to add-one unigrams.
    """

    space: KeySpace
    prior: float
    coding: FilterEncoding
    train_tokens: int
    distinct_tokens: int

    def score(self, texts: pa.BinaryArray, lookup: Lookup) -> pa.StructArray:
        keys, offsets = self.space.keys(texts)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        levels, exact_counts = lookup(unique_keys)
        counts = self.coding.counts(levels[inverse])
        exact_counts = exact_counts[inverse[0]]
        smoothed_total = self.train_tokens + self.distinct_tokens + 1
        counts[0] = np.minimum(counts[0], self.train_tokens)
        probability = (counts[0] + 1) / smoothed_total
        for lower_order, higher_order in pairwise(counts):
            # An n-gram cannot be more frequent than its prefix or suffix. Clamping removes most filter false positives.
            context = np.roll(lower_order, 1)
            np.minimum(higher_order, np.minimum(context, lower_order), out=higher_order)
            probability = (higher_order + self.prior * probability) / (
                context + self.prior
            )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            values[offsets[:-1]] = 0
            return np.add.reduceat(values, offsets[:-1])

        n_known = sum_per_text((exact_counts > 0).astype(np.int64))
        base_score = sum_per_text(np.log10((exact_counts + 1) / smoothed_total))
        fields = [
            np.diff(offsets) - 1,
            n_known,
            base_score,
            sum_per_text(np.log10(probability)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "n_known", "base_score", "score"]
        )


@dataclass(frozen=True)
class NgramModel:
    """A trained model: a table in the shared folder with one row per shard, and its :class:`Scorer`."""

    table: DataFrame
    scorer: Scorer
    largest_shard_bytes: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        prior: float = 1000.0,
        coding: FilterEncoding = FilterEncoding(),
        text: str = "text",
    ) -> Self:
        """Count every n-gram of up to ``order`` tokens in all texts, and build the filter shard by shard.

        Counts are pre-aggregated within each slice of a task, and across slices for repeated n-grams, so even the most
        frequent n-gram shuffles only one count per task. A null or empty text contributes only the end token, and
        duplicate rows are counted each time. Empty input produces an empty model that gives every token probability 1.
        """
        if order < 1 or prior <= 0:
            raise ValueError("order and prior must be positive")
        spark = docs.sparkSession
        texts = docs.select(utf8(text).alias("text"))
        corpus_bytes = texts.selectExpr("sum(length(text) + 8L)").first()[0] or 0
        key_space = KeySpace(
            order,
            max(
                math.ceil(corpus_bytes / SHARD_TEXT_BYTES),
                spark.sparkContext.defaultParallelism,
            ),
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return key_space.counted(
                iter_coalesced_slices(
                    (batch["text"] for batch in batches), COUNTING_BYTES
                )
            )

        def aggregate_shard(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
            return _build_shard_row(
                key[0].as_py(), *sum_counts_by_key(*merge_runs(runs, values=1)), coding
            )

        prepare_workers(spark)
        runs = texts.mapInArrow(count_ngrams, f"shard long, {RUN_COLUMNS}").groupBy(
            "shard"
        )
        table = _spool_with_shuffle_cleanup(
            runs.applyInArrow(aggregate_shard, _SHARDS_SCHEMA), "ngrams"
        )
        stats = table.selectExpr("sum(total)", "sum(kinds)", "max(bytes)").first()
        train_tokens, distinct_tokens, largest_shard_bytes = (
            value or 0 for value in stats
        )
        return cls(
            table,
            Scorer(key_space, prior, coding, train_tokens, distinct_tokens),
            largest_shard_bytes,
        )

    def score(
        self,
        docs: DataFrame,
        text: str = "text",
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Add ``score``, the log10 probability of each full text, and the unigram baseline columns.

        The baseline columns are ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``. At most
        ``broadcast_bytes`` of the model are broadcast; if the whole model fits, no shuffle is needed. A null or empty
        text is scored as just the end token. All rows are preserved, including duplicates, and existing columns with
        these four names are overwritten.
        """
        spark = docs.sparkSession
        scorer = self.scorer
        num_shards = self.scorer.space.shards
        fits_in_broadcast = self.largest_shard_bytes * num_shards <= broadcast_bytes
        num_local_shards = (
            num_shards
            if fits_in_broadcast
            else max(broadcast_bytes, 0) // 2 // max(self.largest_shard_bytes, 1)
        )
        shard_rows = (
            self.table.filter(F.col("shard") < num_local_shards)
            .select("shard", "bits", "tokens")
            .toLocalIterator()
        )
        frequent = self._most_frequent(
            num_local_shards, broadcast_bytes // 2 // _ANSWER_BYTES
        )
        counts = BroadcastCounts(
            ShardCounts(scorer.coding, num_shards, shard_rows),
            num_shards,
            num_local_shards,
            frequent,
        )
        broadcast_counts = spark.sparkContext.broadcast(counts)
        if not fits_in_broadcast:
            return self._score_with_answers(
                docs, text, broadcast_counts, num_local_shards
            )

        def score_slice(texts: pa.BinaryArray) -> pa.StructArray:
            return scorer.score(texts, broadcast_counts.value.look_up)

        return expand_struct(
            docs,
            map_slices(spark, score_slice, utf8(text), _SCORES_SCHEMA, SCORING_BYTES),
        )

    def _most_frequent(self, first_shard: int, max_keys: int) -> pa.Table:
        """Return up to ``max_keys`` of the most frequent keys from ``first_shard`` onwards.

        Keys are bucketed by ``floor(log2(count))``, and only whole buckets are selected, highest first.
        """
        if first_shard >= self.scorer.space.shards:
            return pa.table(
                dict.fromkeys(["key", "count", "level"], np.empty(0, np.int64))
            )
        keys = self.table.filter(F.col("shard") >= first_shard).selectExpr(
            "inline(frequent)"
        )
        histogram = (
            keys.groupBy(*aliased_exprs(magnitude="floor(log2(count))"))
            .count()
            .collect()
        )
        selected = [
            magnitude
            for magnitude, _ in histogram
            if sum(n for m, n in histogram if m >= magnitude) <= max_keys
        ]
        return keys.filter(F.expr("floor(log2(count))").isin(selected)).toArrow()

    def _score_with_answers(
        self,
        docs: DataFrame,
        text: str,
        broadcast_counts: Broadcast,
        num_local_shards: int,
    ) -> DataFrame:
        """Store the texts in compressed blocks, run the shard lookups, and score each block with its results."""
        scorer = self.scorer
        digest_col = unique_column_name(docs, "_digest")
        scores_col = unique_column_name(docs, "_scores")
        keyed_docs = docs.withColumn(digest_col, F.unhex(F.sha2(utf8(text), 256)))
        blocks = _serialize_blocks(
            keyed_docs.select(
                F.col(digest_col).alias("digest"), utf8(text).alias("text")
            ),
            SCORING_BYTES,
        )
        block_groups = (
            blocks.filter(F.col("block") % PROBE_WAVES == pass_index)
            for pass_index in range(PROBE_WAVES)
        )
        lookup_results = union_all(
            self._ask_shards(group, broadcast_counts, num_local_shards)
            for group in block_groups
        )

        def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
            texts = _deserialize_block(block["content"][0])
            scores = scorer.score(
                texts["text"],
                lambda keys: _merge_lookup_results(
                    keys, broadcast_counts.value, lookup_results
                ),
            )
            return pa.table({digest_col: texts["digest"], scores_col: scores})

        cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
        scored = cogrouped.applyInArrow(
            score_block, f"{digest_col} binary, {scores_col} struct<{_SCORES_SCHEMA}>"
        ).dropDuplicates([digest_col])
        return expand_struct(
            join_lookup(keyed_docs, scored, [digest_col]), F.col(scores_col)
        ).drop(digest_col, scores_col)

    def _ask_shards(
        self, blocks: DataFrame, broadcast_counts: Broadcast, num_local_shards: int
    ) -> DataFrame:
        """Look up the keys missing from the broadcast, and return the results per block and shard."""
        coding = self.scorer.coding
        key_space = self.scorer.space

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, content in (
                row
                for batch in batches
                for row in zip(batch["block"], batch["content"])
            ):
                keys = np.sort(
                    key_space.keys(_deserialize_block(content)["text"])[0], axis=None
                )
                keys = keys[find_run_boundaries(keys)[:-1]]
                runs = key_space.runs(keys[broadcast_counts.value.lacks(keys)])
                yield runs.append_column("block", pa.repeat(block_id, len(runs)))

        def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            return _lookup_keys(
                requests, ShardCounts(coding, key_space.shards, shard.to_pylist())
            )

        # When scoring far more text than was used for training, salt and replicate shards to bound probes per group.
        num_salts = max(
            1, blocks.count() * SCORING_BYTES // (key_space.shards * SHARD_TEXT_BYTES)
        )
        requests = blocks.mapInArrow(
            build_requests, f"shard long, {RUN_COLUMNS}, block long"
        )
        grouped_requests = requests.withColumn(
            "lane", F.pmod(F.xxhash64("block"), num_salts)
        ).groupBy("shard", "lane")
        remote_shards = self.table.filter(F.col("shard") >= num_local_shards)
        salted_shards = remote_shards.selectExpr(
            "shard", "bits", "tokens", f"explode(sequence(0L, {num_salts - 1})) AS lane"
        )
        return _spool_with_shuffle_cleanup(
            grouped_requests.cogroup(
                salted_shards.groupBy("shard", "lane")
            ).applyInArrow(probe_shard, _LOOKUP_RESULTS_SCHEMA),
            "answers",
        )


def _spool_with_shuffle_cleanup(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` with shuffle file cleanup, since the shuffled keys use far more disk than the result."""
    with temporarily(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return spool(df, purpose)


def _build_shard_row(
    shard_id: int, keys: np.ndarray, counts: np.ndarray, coding: FilterEncoding
) -> pa.Table:
    bits = build_shard(keys, counts, coding)
    unigrams = np.stack([keys, counts])[:, is_token(keys)]
    keys = keys[counts >= FREQUENT_COUNT]
    counts = counts[counts >= FREQUENT_COUNT]
    levels = LogFrequencyFilter(coding, 1, [(0, bits)]).levels(keys).astype(np.int16)
    frequent = pa.record_batch(
        {"key": keys.view(np.int64), "count": counts.view(np.int64), "level": levels}
    )
    return pa.table(
        {
            "shard": [shard_id],
            "bits": [bits],
            "tokens": [unigrams.tobytes()],
            "frequent": pa.ListArray.from_arrays(
                [0, len(keys)], frequent.to_struct_array()
            ),
            "total": [int(unigrams[1].sum())],
            "kinds": [unigrams.shape[1]],
            "bytes": [len(bits) + unigrams.nbytes],
        }
    )


def _serialize_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Serialize each slice of rows into one compressed ``content`` value with a ``block`` id."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for text_slice in iter_slices(batch["text"], block_bytes):
                rows = pa.record_batch(
                    {"digest": batch["digest"][: len(text_slice)], "text": text_slice}
                )
                batch = batch[len(text_slice) :]
                with pa.ipc.new_stream(
                    sink := pa.BufferOutputStream(), rows.schema, options=options
                ) as stream:
                    stream.write(rows)
                yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

    serialized = texts.mapInArrow(serialize_partition, "content binary")
    return spool(
        serialized.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )


def _deserialize_block(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _lookup_keys(requests: pa.Table, counts: ShardCounts) -> pa.Table:
    """Return the filter levels (one byte per key) and exact unigram counts for each run of keys, in request order."""
    (keys,), request_indices = decode_runs(requests, values=0)
    (levels, exact_counts), boundaries, is_unigram = (
        counts.look_up(keys),
        find_run_boundaries(request_indices),
        is_token(keys),
    )
    return (
        requests.select(["block", "shard"])
        .take(request_indices[boundaries[:-1]].astype(np.int64))
        .append_column("levels", binary_array(levels, boundaries.astype(np.int32)))
        .append_column(
            "counts",
            pa.ListArray.from_arrays(
                sizes_to_offsets(is_unigram)[boundaries],
                exact_counts[is_unigram].view(np.int64),
            ),
        )
    )


def _merge_lookup_results(
    keys: np.ndarray, local_counts: BroadcastCounts, lookup_results: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    (levels, exact_counts), missing_indices, lookup_results = (
        local_counts.look_up(keys),
        local_counts.lacks(keys),
        lookup_results.sort_by("shard"),
    )
    levels[missing_indices] = flatten_bytes(
        lookup_results["levels"].combine_chunks().cast(pa.binary())
    )[0]
    exact_counts[missing_indices[is_token(keys[missing_indices])]] = (
        lookup_results["counts"].combine_chunks().flatten().to_numpy()
    )
    return levels, exact_counts
