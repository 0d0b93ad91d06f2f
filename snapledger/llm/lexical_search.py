"""Ranked lexical search that indexes the query items and streams the documents through that index.

The corpus is neither indexed nor shuffled. A term is a sequence of ASCII letters, ASCII digits and non-ASCII
characters, with A-Z lowercased. BM25 scores use integer arithmetic, so they do not depend on summation order.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.llm.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from snapledger.llm.frames import column, spool, utf8
from snapledger.llm.runtime import ROW_BYTES, map_slices
from snapledger.operators.ordered import GroupedRows, RunningAggregate
from snapledger.session import create_small_df, union_all

BLOCK_BYTES = 32 << 20
# Target size of a scoring batch, counted as score matrix cells plus matching postings.
CELLS_PER_BATCH = 1 << 18
# Each item's heaps are first merged in this many salt buckets, so that no single task receives all of them.
_MERGE_LANES = 64

_HITS_SCHEMA = "item long, doc_id long, score long"
_TERM_COUNTS_SCHEMA = "length long, terms array<int>, counts array<int>"
# Maps bytes that can be part of a term to lowercase, and all other bytes to a space.
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent. A score is the sum of IDF times saturated term frequency."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, n_docs: int, doc_freq: int) -> int:
        """Return a term's inverse document frequency in thousandths."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_factors(
        self, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return the document length normalisation factors in percent.

        The product uses Python integers because it can overflow 64 bits on a large corpus.
        """
        return (
            100
            - self.b_percent
            + lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        ).astype(np.int64)

    def saturations(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies in millionths."""
        return (
            1_000_000_000 * counts // (1000 * counts + self.k1_tenths * length_factors)
        )


def ranked_search(
    items: DataFrame,
    docs: DataFrame,
    k: int = 10,
    ranking: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
    item_id: str = "item_id",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Items are indexed and broadcast in blocks of at most ``block_bytes`` plus one item. Each block scans the corpus once
    to materialise per-document counts of its terms. Corpus statistics are aggregated from those counts, which are then
    streamed through the index into one top-``k`` heap per item and task.

    Ties are broken by ascending ``doc_id``. A null text has no terms. Every row of ``docs`` is a document, including
    duplicates; documents with a null id count towards the statistics but are never returned. Items are deduplicated by
    id (including null), keeping the greatest text. Other columns are ignored, and an empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    texts = docs.select(
        column(doc_id).cast("long").alias("doc_id"), utf8(text).alias("text")
    )
    items_df = spool(
        _assign_item_offsets(
            items.select(column(item_id).alias("item_id"), utf8(text).alias("text"))
        ),
        "items",
    )
    hits = [create_small_df(docs.sparkSession, [], _HITS_SCHEMA)]
    for (start,) in (
        items_df.selectExpr(f"item - item % {block_bytes:d}").distinct().collect()
    ):
        block = items_df.filter(
            F.col("item").between(start, start + block_bytes - 1)
        ).select("item", "text")
        hits.append(_search_block(ItemIndex.of(block.toArrow()), texts, k, ranking))
    partial_top_k = _top_k_hits(
        union_all(hits).withColumn("lane", F.pmod(F.xxhash64("doc_id"), _MERGE_LANES)),
        ["item", "lane"],
        k,
    )
    return (
        _top_k_hits(partial_top_k, ["item"], k)
        .join(items_df, "item")
        .select("item_id", "rank", "doc_id", "score")
    )


class TermCounts(NamedTuple):
    """Term frequencies for a batch of texts, in compressed sparse row (CSR) layout.

    ``lengths`` holds each text's total term count; ``offsets`` delimits its in-vocabulary ``terms`` and ``counts``.
    """

    lengths: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray, vocabulary: pa.StringArray) -> Self:
        terms, text_indices = _tokenize(texts)
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        pairs, counts = np.unique(
            (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
        return cls(
            np.bincount(text_indices, minlength=len(texts)),
            offsets,
            pairs.astype(np.int32),
            counts,
        )

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> Self:
        terms, counts = (
            batch[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        offsets = sizes_to_offsets(pc.list_value_length(batch["terms"]).to_numpy())
        return cls(batch["length"].to_numpy(), offsets, terms, counts.astype(np.int64))

    def to_arrow(self) -> pa.StructArray:
        lists = (
            pa.ListArray.from_arrays(self.offsets, pa.array(arr, pa.int32()))
            for arr in (self.terms, self.counts)
        )
        return pa.StructArray.from_arrays(
            [self.lengths, *lists], ["length", "terms", "counts"]
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each entry in ``terms`` belongs to."""
        return np.arange(len(self.lengths)).repeat(np.diff(self.offsets))


class ItemIndex(NamedTuple):
    """An inverted index mapping each ``vocabulary`` term to a posting list of items and term frequencies."""

    items: np.ndarray
    vocabulary: pa.StringArray
    offsets: np.ndarray
    holders: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> Self:
        texts = block["text"].combine_chunks().cast(pa.binary())
        vocabulary = pc.unique(_tokenize(texts)[0])
        item_terms = TermCounts.of(texts, vocabulary)
        by_term = np.argsort(item_terms.terms, kind="stable")
        offsets = sizes_to_offsets(np.bincount(item_terms.terms))
        item_idx, term_freqs = (
            values[by_term].astype(np.int32)
            for values in (item_terms.owners, item_terms.counts)
        )
        return cls(block["item"].to_numpy(), vocabulary, offsets, item_idx, term_freqs)

    def scores(
        self, docs: TermCounts, term_scores: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each document batch's slice and its document-by-item matrix of summed ``term_scores``."""
        starts = self.offsets[docs.terms]
        doc_indices = docs.owners
        n_items = len(self.items)
        sizes = self.offsets[docs.terms + 1] - starts
        cell_offsets = sizes_to_offsets(sizes)[docs.offsets[:-1]] + n_items * np.arange(
            len(docs.lengths)
        )
        for start, end in pairwise(
            find_run_boundaries(cell_offsets // CELLS_PER_BATCH)
        ):
            batch = slice(docs.offsets[start], docs.offsets[end])
            postings = concat_ranges(starts[batch], sizes[batch])
            sums = np.zeros((end - start) * n_items, np.int64)
            cells = ((doc_indices[batch] - start) * n_items).repeat(
                sizes[batch]
            ) + self.holders.take(postings)
            np.add.at(
                sums,
                cells,
                term_scores[batch].repeat(sizes[batch]) * self.repeats.take(postings),
            )
            yield slice(start, end), sums.reshape(-1, n_items)


class ItemHeaps:
    """Min-heaps of each item's top ``k`` documents. Once a heap is full, a candidate must outrank its worst entry."""

    def __init__(self, items: np.ndarray, k: int):
        self._items, self._k = items, k
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in items]
        self._bar_scores = np.zeros(len(items), np.int64)
        self._bar_ids = np.full(len(items), np.iinfo(np.int64).min)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the heaps with a batch of candidate documents. ``scores`` has one column per item."""
        wins_tie = (scores == self._bar_scores) & (doc_ids[:, None] < self._bar_ids)
        rows, items = np.nonzero((scores > self._bar_scores) | wins_tie)
        for item, score, doc_id in np.stack(
            [items, scores[rows, items], doc_ids[rows]], axis=1
        ).tolist():
            heap = self._heaps[item]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
            if len(heap) == self._k:
                self._bar_scores[item], self._bar_ids[item] = heap[0][0], -heap[0][1]

    def to_arrow(self) -> pa.RecordBatch:
        heaps = zip(self._items.tolist(), self._heaps, strict=True)
        hits = np.array(
            [
                (item, -negated_id, score)
                for item, heap in heaps
                for score, negated_id in heap
            ],
            np.int64,
        )
        return pa.record_batch(list(hits.reshape(-1, 3).T), ["item", "doc_id", "score"])


def _assign_item_offsets(items: DataFrame) -> DataFrame:
    """Deduplicate items by id and set ``item`` to the cumulative size of all preceding items."""
    deduplicated = items.groupBy("item_id").agg(F.max("text").alias("text"))
    with_offsets = GroupedRows([]).before(
        deduplicated,
        ["item_id"],
        item=RunningAggregate("sum", f"length(text) + {ROW_BYTES}L"),
    )
    return with_offsets.fillna({"item": 0})


def _search_block(
    index: ItemIndex, texts: DataFrame, k: int, ranking: Bm25
) -> DataFrame:
    spark = texts.sparkSession
    index_bc = spark.sparkContext.broadcast(index)

    def count_terms(batch: pa.BinaryArray) -> pa.StructArray:
        return TermCounts.of(batch, index_bc.value.vocabulary).to_arrow()

    nested = texts.select(
        "doc_id",
        map_slices(spark, count_terms, F.col("text"), _TERM_COUNTS_SCHEMA).alias(
            "found"
        ),
    )
    term_counts = spool(nested.select("doc_id", "found.*"), "term-counts")
    n_docs, n_terms = term_counts.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    doc_freqs = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(len(index.vocabulary), np.int64)
    weights[doc_freqs["term"].to_numpy()] = [
        ranking.weight(n_docs, freq) for freq in doc_freqs["count"].to_pylist()
    ]
    weights_bc = spark.sparkContext.broadcast(weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = ItemHeaps(index_bc.value.items, k)
        for batch in batches:
            docs = TermCounts.from_arrow(batch)
            doc_ids = batch["doc_id"].to_numpy()
            factors = ranking.length_factors(docs.lengths, n_docs, n_terms)[docs.owners]
            term_scores = weights_bc.value[docs.terms] * ranking.saturations(
                docs.counts, factors
            )
            for doc_slice, scores in index_bc.value.scores(docs, term_scores):
                heaps.offer(doc_ids[doc_slice], scores)
        yield heaps.to_arrow()

    # Materialise eagerly so that executors hold only one block's index at a time.
    hits = spool(
        term_counts.filter("doc_id IS NOT NULL AND length > 0").mapInArrow(
            score_batches, _HITS_SCHEMA
        ),
        "hits",
    )
    index_bc.destroy()
    weights_bc.destroy()
    return hits


def _tokenize(texts: pa.BinaryArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened terms of all texts, and the index of the text that each came from."""
    data, offsets = flatten_bytes(texts)
    tokens = pc.ascii_split_whitespace(
        binary_array(data.tobytes().translate(_NORMALISATION_TABLE), offsets).view(
            pa.string()
        )
    )
    is_term = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_term),
        pc.list_parent_indices(tokens).to_numpy().astype(np.int64)[is_term],
    )


def _top_k_hits(hits: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)
