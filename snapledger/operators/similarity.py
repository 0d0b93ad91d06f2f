"""Exact clustering of sets by Jaccard similarity.

*Small sets* are indexed by every subset large enough to be their intersection with a similar set. If a shared subset
makes two sets similar, both are also similar to the smallest set indexed by it. One edge per set and subset therefore
yields the correct connected components without enumerating pairs, however dense the clusters are.

*Large sets* have too many such subsets, so their members are hash-partitioned into *parts*. If the part count exceeds
half the maximum symmetric difference of two similar sets, the two differ by at most one member in some part (the
pigeonhole filter of Deng, Li, Wen and Feng, VLDB 2015). Each set is indexed by every part and its leave-one-out
variants, and is compared only with sets in the same buckets. A 64-bit sketch prunes most of these candidates, and the
rest are verified exactly.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs, struct_sql
from snapledger.operators.components import with_components
from snapledger.operators.skew import join_lookup, join_summary
from snapledger.session import freeze, union_all

# A set is small if both its member count and its number of indexed subsets are within these limits.
SMALL_SET_MEMBERS, SMALL_SET_SUBSETS = 64, 1200
BLOCK_SIZE = 64
FIRST_PARTNERS = 3
# Maximum times a bucket of many unrelated sets is split on their remaining members before comparing them directly.
RESPLITS = 2


def cluster_similar_sets(
    sets: DataFrame, scope: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Add ``component``, which identifies each set's connected component in the similarity graph.

    Hot buckets of large sets are split into blocks, where each set is first compared with only a few sampled
    candidates. This pass is linear and connects most of a dense cluster. Buckets that still contain many components
    are split again. Sets remaining outside a bucket's largest component are then replicated to every block, so no
    edge between components is missed and no task processes an entire bucket.

    Args:
        sets: One row per distinct set, with ``members``: a non-empty array without duplicates.
        scope: Only sets with equal values in these columns are compared.
        threshold: Minimum Jaccard similarity (intersection size over union size) for two sets to be similar.
    """
    with_ids = freeze(sets.withColumn("set_id", F.monotonically_increasing_id()))
    hashed = with_ids.selectExpr(
        "set_id",
        f"xxhash64({', '.join(['0', *scope])}) AS bucket",
        "size(members) AS size",
        "transform(members, m -> xxhash64(m)) AS hashes",
    )

    def assign_components(
        df: DataFrame, node_col: str, *candidates: DataFrame
    ) -> DataFrame:
        return with_components(
            df,
            node_col,
            _confirmed(union_all(candidates).distinct(), with_ids, scope, threshold),
        )

    max_small_size = _max_small_set_size(threshold)
    subset_edges = _build_subset_edges(
        hashed.filter(f"size <= {max_small_size}"), max_small_size, threshold
    )
    if hashed.filter(f"size > {max_small_size}").isEmpty():
        return assign_components(with_ids, "set_id", subset_edges).drop("set_id")

    sets_to_index = hashed.filter(
        f"size >= {math.ceil(threshold * (max_small_size + 1))}"
    )
    index = freeze(_file(_init_index_entries(sets_to_index, threshold)))
    hot_buckets = freeze(
        index.groupBy("bucket")
        .agg(*aliased_exprs(blocks=f"count(*) div {BLOCK_SIZE} + 1"))
        .filter("blocks > 1")
    )
    with_blocks = _assign_blocks(join_summary(index, hot_buckets, ["bucket"]))
    regular_entries = with_blocks.filter("blocks IS NULL")
    hot_entries = with_blocks.filter("blocks > 1")
    candidates = [
        subset_edges,
        _find_candidate_pairs(
            regular_entries.filter("whole"), regular_entries, threshold
        ),
    ]
    if hot_buckets.isEmpty():
        return assign_components(with_ids, "set_id", *candidates).drop("set_id")

    candidates.append(
        _sample_candidates(
            _find_candidate_pairs(hot_entries, hot_entries.filter("whole"), threshold)
        )
    )
    clustered = freeze(
        assign_components(with_ids, "set_id", *candidates).withColumnRenamed(
            "component", "node"
        )
    )
    hot_entries = hot_entries.drop("node", "blocks", "block").join(
        clustered.select("set_id", "node"), "set_id"
    )
    return assign_components(
        clustered,
        "node",
        *_iter_cross_component_candidates(hot_entries, hashed, threshold),
    ).drop("set_id", "node")


def _max_small_set_size(threshold: Fraction) -> int:
    def is_small(size: int) -> bool:
        return (
            sum(
                math.comb(size, k) for k in range(math.ceil(threshold * size), size + 1)
            )
            <= SMALL_SET_SUBSETS
        )

    return max(takewhile(is_small, range(SMALL_SET_MEMBERS + 1)))


def _build_subset_edges(
    sets: DataFrame, largest: int, threshold: Fraction
) -> DataFrame:
    """Link each small set to the smallest set sharing each of its subsets, if that overlap meets the threshold."""
    num = threshold.numerator
    denom = threshold.denominator
    set_hash = "aggregate(hashes, bucket, (sum, h) -> sum ^ h)"
    subsets = sets.selectExpr("*", f"{set_hash} AS subset", "size AS kept", "0 AS last")
    # Each step may remove one more member positioned after the ``last`` one removed; 0 means no removal.
    for step in range(largest - math.ceil(threshold * largest)):
        can_remove = f"kept = size - {step} AND last < size AND (kept - 1) * {denom} >= size * {num}"
        positions = (
            f"concat(array(0), if({can_remove}, sequence(last + 1, size), array()))"
        )
        exploded = subsets.selectExpr("*", f"explode({positions}) AS out")
        updates = {
            "subset": "subset ^ coalesce(get(hashes, out - 1), 0)",
            "kept": "kept - int(out > 0)",
            "last": "out",
        }
        subsets = exploded.withColumns(
            {name: F.expr(sql) for name, sql in updates.items()}
        ).drop("out")
    subsets = subsets.select("set_id", "size", "subset", "kept")
    agg_exprs = aliased_exprs(
        other_id="min_by(set_id, size)", least="min(size)", sets="count(*)"
    )
    smallest_sets = subsets.groupBy("subset").agg(*agg_exprs)
    return (
        join_lookup(subsets, smallest_sets.filter("sets > 1"), ["subset"], "inner")
        .filter(
            f"set_id <> other_id AND kept * {denom} >= (size + least - kept) * {num}"
        )
        .selectExpr("set_id", "other_id", "set_id AS a", "other_id AS b")
    )


def _init_index_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Create one entry per set and number of ``parts``, with the set as its own ``node`` and no parts ``used``."""
    sketch = "aggregate(hashes, 0L, (bits, h) -> bits ^ shiftleft(1L, int(h >>> 58)))"
    entries = sets.selectExpr(
        "*",
        "set_id AS node",
        f"{sketch} AS sketch",
        "CAST(array() AS array<int>) AS used",
    )
    return entries.selectExpr("*", f"explode({_part_counts_sql(threshold)}) AS parts")


def _file(sets: DataFrame) -> DataFrame:
    """Index sets into sub-buckets of each ``bucket``, based on the members outside the parts already ``used``.

    Returns one narrow row per set and new ``bucket``; ``whole`` is false for the leave-one-out variants of a part.
    """
    part_sql = "int(pmod(xxhash64({}, h), parts))".format
    unused_hashes = f"filter(hashes, h -> NOT array_contains(transform(used, (p, depth) -> p = {part_sql('depth')}), true))"
    whole_parts = "transform(sequence(0, parts - 1), p -> struct(p AS part, 0L AS left_out, true AS whole))"
    leave_one_out = f"transform({unused_hashes}, h -> struct({part_sql('size(used)')} AS part, h AS left_out, false AS whole))"
    signature = (
        "left_out ^ bit_xor(left_out) OVER (PARTITION BY set_id, bucket, parts, part)"
    )
    entry_cols = ("set_id", "node", "size", "sketch", "parts")
    return sets.selectExpr(
        *entry_cols, "bucket", "used", f"inline(concat({whole_parts}, {leave_one_out}))"
    ).selectExpr(
        *entry_cols,
        "whole",
        "array_append(used, part) AS used",
        f"xxhash64(bucket, parts, part, {signature}) AS bucket",
    )


def _part_counts_sql(threshold: Fraction) -> str:
    """Return SQL for the part counts to index a set with.

    The smaller set of a pair determines the count, so every possible size of that set is covered. Extra parts do
    not affect correctness, and rounding up to a power of two limits how many times a large set is indexed.
    """
    num = threshold.numerator
    denom = threshold.denominator
    size_bounds = (f"((size * {num} + {denom - 1}) div {denom})", "size")
    min_parts, max_parts = (
        f"int({size} * {denom - num} div {num} div 2 + 1)" for size in size_bounds
    )
    round_up = "n -> if(n <= 4, n, shiftleft(1, length(bin(n - 1))))"
    return f"array_distinct(transform(sequence({min_parts}, {max_parts}), {round_up}))"


def _assign_blocks(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "*", "pmod(xxhash64(bucket, set_id), coalesce(blocks, 1)) AS block"
    )


def _iter_cross_component_candidates(
    entries: DataFrame, hashed: DataFrame, threshold: Fraction
) -> Iterator[DataFrame]:
    """Yield all candidate pairs between different components (nodes) within each bucket."""
    for splits_left in range(RESPLITS, -1, -1):
        entries = freeze(entries)
        agg_exprs = aliased_exprs(
            blocks=f"sum(count) div {BLOCK_SIZE} + 1",
            largest="max_by(node, count)",
            outsiders="sum(count) - max(count)",
        )
        mixed_buckets = freeze(
            entries.groupBy("bucket", "node")
            .count()
            .groupBy("bucket")
            .agg(*agg_exprs)
            .filter("outsiders > 0")
        )
        needs_split = f"outsiders > {BLOCK_SIZE} AND {splits_left} > 0"
        with_blocks = _assign_blocks(
            join_lookup(
                entries,
                mixed_buckets.filter(f"NOT ({needs_split})"),
                ["bucket"],
                "inner",
            )
        )
        replicated = with_blocks.filter("node <> largest").withColumn(
            "block", F.expr("explode(sequence(0, blocks - 1))")
        )
        yield _find_candidate_pairs(replicated, with_blocks, threshold)
        if mixed_buckets.filter(needs_split).isEmpty():
            return
        to_split = entries.join(
            mixed_buckets.filter(needs_split), "bucket", "left_semi"
        )
        entries = _file(to_split.join(hashed.select("set_id", "hashes"), "set_id"))


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of sets from different nodes that share a block and pass the sketch filter.

    The filter has no false negatives: the sketches' Hamming distance is at most the sets' symmetric difference size.
    """
    num = threshold.numerator
    denom = threshold.denominator
    right_entries = right.selectExpr(
        "bucket", "block", "struct(set_id, node, size, sketch, whole) AS other"
    )
    return (
        left.join(right_entries, ["bucket", "block"])
        .filter("node <> other.node AND (whole OR other.whole)")
        .filter(
            f"{denom + num} * bit_count(sketch ^ other.sketch) <= {denom - num} * (size + other.size)"
        )
        .selectExpr(
            "set_id", "other.set_id AS other_id", "node AS a", "other.node AS b"
        )
    )


def _sample_candidates(candidates: DataFrame) -> DataFrame:
    """Pseudo-randomly sample up to ``FIRST_PARTNERS`` candidates per set. Assumes each set is still its own node."""
    sample_exprs = (
        f"min_by(other_id, xxhash64({seed}, set_id, other_id))"
        for seed in range(FIRST_PARTNERS)
    )
    return (
        candidates.groupBy("set_id")
        .agg(*aliased_exprs(partners=f"array({', '.join(sample_exprs)})"))
        .selectExpr("set_id", "explode(partners) AS other_id")
        .selectExpr("*", "set_id AS a", "other_id AS b")
    )


def _confirmed(
    candidates: DataFrame, sets: DataFrame, scope: Sequence[str], threshold: Fraction
) -> DataFrame:
    num = threshold.numerator
    denom = threshold.denominator
    set_struct = struct_sql([*scope, "members"])
    overlap = "size(array_intersect(this.members, that.members))"
    size_sum = "size(this.members) + size(that.members)"
    conditions = [
        f"{num + denom} * {overlap} >= {num} * ({size_sum})",
        *(f"this.{c} = that.{c}" for c in scope),
    ]
    return (
        candidates.join(sets.selectExpr("set_id", f"{set_struct} AS this"), "set_id")
        .join(
            sets.selectExpr("set_id AS other_id", f"{set_struct} AS that"), "other_id"
        )
        .filter(" AND ".join(conditions))
        .select("a", "b")
    )
