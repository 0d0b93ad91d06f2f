"""Exact set similarity join for large groups of sets that MinHash buckets cannot separate.

Based on the prefix and positional filters of PPJoin (Xiao et al., 2008). Shingles that occur in the same nodes form
one *passage*. Each node's passages are sorted by ascending frequency, so the overlap of two sets is bounded by the
number of shingles remaining in each (``left``) from their first common passage onward. Boilerplate sorts last, where
too few shingles remain, so texts that share only boilerplate are never compared.

A node has a *posting* in the posting list of each passage where enough shingles remain. A posting is *weak* if too few
remain for the node to be the smaller set of a pair. Two weak postings are never paired, nor are two postings from the
list's largest component. Where this leaves few pairs per member, the pairs are enumerated directly. The other lists,
typical of pages generated from one template, are split into blocks, and the task that compares two blocks emits only
pairs with similar sketches.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs
from snapledger.llm.frames import spool
from snapledger.llm.minhash import SKETCH_WORDS
from snapledger.llm.runtime import prepare_workers
from snapledger.operators.skew import join_lookup

# Expected number of nodes per block, and how many of them are compared with another block in one batch.
BLOCK_NODES, _STRIP_NODES = 1024, 128
# Three edges per node connect almost all of a cluster whose members have at least that many neighbours.
FIRST_PARTNERS = 3

# Bit flags for a posting's ``kind``. Two postings can form a pair only if their kinds share no bits.
_IN_LARGEST, _WEAK, _KINDS = 1, 2, 4
_PAIR_COLUMNS = ("a", "of_a", "b", "of_b", "apart")


@dataclass(frozen=True)
class PrefixFilter:
    """Generates candidate pairs whose Jaccard similarity may reach ``percent``.

    Each pair consists of nodes ``a`` and ``b`` and their components ``of_a`` and ``of_b``.
    """

    percent: int

    def postings(self, sets: DataFrame) -> DataFrame:
        """Build postings for ``sets`` (``node``, ``component``, ``hashes``).

        The result is passed through :func:`filter_cross_component_postings`. A passage is identified by a hash of the
        nodes that contain it. A hash collision only merges two posting lists, so no pairs are lost.
        """
        shingles = sets.selectExpr(
            "node", "component", "size(hashes) AS size", "explode(hashes) AS shingle"
        )
        passage_id_sql = "xxhash64(count(*), min(component), bit_xor(hash(node)))"
        agg_exprs = aliased_exprs(
            nodes="count(*)",
            passage=passage_id_sql,
            mixed="min(component) < max(component)",
        )
        shingle_stats = shingles.groupBy("shingle").agg(*agg_exprs)
        shared_shingles = join_lookup(
            shingles, shingle_stats.filter("mixed"), ["shingle"], "inner"
        )
        by_frequency_desc = F.sort_array(
            F.collect_list(F.struct("nodes", "passage")), asc=False
        )
        node_passages = shared_shingles.groupBy("node", "component", "size").agg(
            by_frequency_desc["passage"].alias("passages")
        )
        positions_sql = "transform(passages, (passage, later) -> named_struct('passage', passage, 'left', later + 1))"
        prefix_condition = f"100L * p.left >= {self.percent}L * size AND NOT p.passage <=> get(passages, p.left)"
        prefixes = node_passages.selectExpr(
            "node",
            "component",
            "size",
            f"inline(filter({positions_sql}, p -> {prefix_condition}))",
        )
        is_weak_sql = f"NOT {self._enough('left', '2 * size')} AS weak"
        return filter_cross_component_postings(
            spool(prefixes.selectExpr("*", is_weak_sql), "prefixes")
        )

    def listed_pairs(self, postings: DataFrame) -> DataFrame:
        """Return the pairs that pass the positional filter, at most ``members`` times ``rivals`` per posting list."""
        # Look up the smaller set of each pair by component first, to avoid a self-join within a large component.
        index_side = side(
            postings.filter("NOT weak"),
            "b",
            "passage",
            "size AS size_b",
            "left AS left_b",
        )
        components = index_side.groupBy("passage", "of_b").agg(
            F.min("size_b").alias("smallest")
        )
        probe_side = side(postings, "a", "passage", "size", "left").join(
            components, "passage"
        )
        probe_side = probe_side.filter(
            f"of_a <> of_b AND smallest <= size AND {self._enough('left', 'size + smallest')}"
        )
        pairs = probe_side.join(index_side, ["passage", "of_b"]).filter(
            "size_b < size OR size_b = size AND b < a"
        )
        return pairs.filter(
            self._enough("least(left, left_b)", "size + size_b")
        ).select("a", "of_a", "b", "of_b")

    def nearest_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each node with up to ``FIRST_PARTNERS`` nearest neighbours from its own blocks.

        ``postings`` must have a ``sketch`` column. This pass takes linear time and merges most of a connected cluster,
        leaving few cross-component pairs for :meth:`close_pairs`.
        """
        with_blocks = postings.withColumn("block", F.expr(_block_id_sql("members")))
        candidates = self._compared(
            with_blocks.selectExpr("*", "block AS low", "block AS high"),
            nearest_only=True,
        ).distinct()
        rank = F.row_number().over(Window.partitionBy("a").orderBy("apart", "b"))
        return _canonicalize_pairs(
            candidates.withColumn("place", rank).filter(
                F.col("place") <= FIRST_PARTNERS
            )
        )

    def close_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all pairs that pass both the positional filter and the sketch filter.

        ``postings`` must have a ``sketch`` column. Each kind has its own blocks, with ``block % _KINDS == kind``.
        """
        block_sql = f"kind + {_KINDS} * {_block_id_sql('per_kind[kind]')}"
        kind_blocks_sql = (
            f"sequence(bigint(k), {_KINDS} * {_block_count_sql('n')} - 1, {_KINDS})"
        )
        compatible_blocks_sql = f"flatten(transform(per_kind, (n, k) -> if(n > 0 AND (k & kind) = 0, {kind_blocks_sql}, array())))"
        replicated = postings.withColumn("block", F.expr(block_sql)).selectExpr(
            "*", f"explode({compatible_blocks_sql}) AS other"
        )
        tiles = replicated.selectExpr(
            "*", "least(block, other) AS low", "greatest(block, other) AS high"
        )
        return _canonicalize_pairs(self._compared(tiles, nearest_only=False))

    def _enough(self, overlap: str, size_sum: str) -> str:
        return f"({overlap} * {100 + self.percent}L >= {self.percent}L * ({size_sum}))"

    def _compared(self, tiles: DataFrame, nearest_only: bool) -> DataFrame:
        """Return candidate pairs between blocks ``low`` and ``high`` of each list, with a lower bound on distance."""

        def compare_blocks(key: tuple, tile: pa.Table) -> pa.Table:
            low, high = (block_id.as_py() for block_id in key[1:])
            tile = tile.sort_by("node")
            members = _Members.of(tile)
            block_ids = tile["block"].to_numpy()
            low_block = members.at(block_ids == low)
            high_block = members.at(block_ids == high)
            pair_batches = [np.empty((len(_PAIR_COLUMNS), 0), np.int64)]
            for start in range(0, len(low_block.node), _STRIP_NODES):
                batch = low_block.at(slice(start, start + _STRIP_NODES))
                distances, is_candidate = batch.against(high_block, self.percent)
                if nearest_only:
                    nearest = np.where(
                        is_candidate, distances, distances.max() + 1
                    ).argmin(axis=1)
                    is_candidate &= nearest[:, None] == np.arange(len(high_block.node))
                elif low == high:
                    is_candidate &= batch.node[:, None] < high_block.node
                a, b = np.nonzero(is_candidate)
                pair_batches.append(
                    [
                        batch.node[a],
                        batch.component[a],
                        high_block.node[b],
                        high_block.component[b],
                        distances[a, b],
                    ]
                )
            return pa.table(
                list(np.concatenate(pair_batches, axis=1)), names=_PAIR_COLUMNS
            )

        prepare_workers(tiles.sparkSession)
        group_columns = ["passage", "low", "high"]
        grouped = tiles.select(*group_columns, "block", *_Members._fields).groupBy(
            *group_columns
        )
        return grouped.applyInArrow(
            compare_blocks, ", ".join(f"{name} long" for name in _PAIR_COLUMNS)
        )


class _Members(NamedTuple):
    """A subset of one posting list in columnar form. ``sketch`` has one row per 64-bit word."""

    node: np.ndarray
    component: np.ndarray
    size: np.ndarray
    left: np.ndarray
    sketch: np.ndarray

    @classmethod
    def of(cls, postings: pa.Table) -> "_Members":
        sketch_words = (
            postings["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        scalar_columns = (
            postings[name].to_numpy().astype(np.int64) for name in cls._fields[:-1]
        )
        return cls(*scalar_columns, sketch_words.reshape(-1, SKETCH_WORDS).T)

    def at(self, selection: np.ndarray | slice) -> "_Members":
        return _Members(
            *(np.ascontiguousarray(values[..., selection]) for values in self)
        )

    def against(self, other: "_Members", percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise lower bounds on the number of differing shingles, and a cross-component candidate mask."""
        distances = np.abs(self.size[:, None] - other.size)
        size_sums = self.size[:, None] + other.size
        hamming_distances = np.zeros(distances.shape, np.uint16)
        for words, other_words in zip(self.sketch, other.sketch, strict=True):
            hamming_distances += np.bitwise_count(words[:, None] ^ other_words)
        np.maximum(distances, hamming_distances, out=distances)
        is_candidate = (self.component[:, None] != other.component) & (
            distances * (100 + percent) <= size_sums * (100 - percent)
        )
        return distances, is_candidate & (
            np.minimum(self.left[:, None], other.left) * (100 + percent)
            >= size_sums * percent
        )


def filter_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Keep the posting lists that can link two components, adding each posting's ``kind`` and its list's statistics.

    The statistics are ``members`` (the posting count), ``per_kind`` (the count for each kind) and ``rivals`` (an upper
    bound on pairs per member).
    """
    component_counts = postings.groupBy("passage", "component").agg(
        *aliased_exprs(strong="count_if(NOT weak)", weak="count_if(weak)")
    )
    agg_exprs = aliased_exprs(
        parts="count(*)",
        strong="sum(strong)",
        weak="sum(weak)",
        top="max(struct(strong, weak, component))",
    )
    passage_counts = (
        component_counts.groupBy("passage")
        .agg(*agg_exprs)
        .filter("parts > 1 AND strong > 0")
    )
    stat_exprs = aliased_exprs(
        largest="top.component",
        members="strong + weak",
        per_kind="array(strong - top.strong, top.strong, weak - top.weak, top.weak)",
        rivals="strong - top.strong + least(top.strong, weak - top.weak)",
    )
    without_stats = postings.drop("members", "per_kind", "rivals")
    with_stats = join_lookup(
        without_stats,
        passage_counts.select("passage", *stat_exprs),
        ["passage"],
        "inner",
    )
    kind = F.expr(f"if(component = largest, {_IN_LARGEST}, 0) + if(weak, {_WEAK}, 0)")
    return spool(with_stats.withColumn("kind", kind).drop("largest"), "postings")


def side(nodes: DataFrame, alias: str, *extra_exprs: str) -> DataFrame:
    """Alias the node and component columns of ``nodes`` as side ``a`` or ``b`` of a pair."""
    return nodes.selectExpr(
        f"node AS {alias}", f"component AS of_{alias}", *extra_exprs
    )


def _block_count_sql(member_count: str) -> str:
    return f"ceil(({member_count}) / {BLOCK_NODES})"


def _block_id_sql(member_count: str) -> str:
    return f"pmod(xxhash64(passage, node), {_block_count_sql(member_count)})"


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair with the lower component id first, then deduplicate."""
    swapped_sql = "named_struct('a', b, 'of_a', of_b, 'b', a, 'of_b', of_a)"
    ordered_pairs = pairs.selectExpr(
        f"if(of_a < of_b, struct(a, of_a, b, of_b), {swapped_sql}) AS ends", "apart"
    )
    return ordered_pairs.select("ends.*", "apart").distinct()
