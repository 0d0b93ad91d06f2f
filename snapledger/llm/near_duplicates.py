"""Near-duplicate document detection using MinHash LSH with tensored banding.

1. Compute a signature for each text. Texts with identical shingle sets are collapsed into one *node*.
2. Hash every pair of a node's half-keys to an LSH *bucket*, after dropping half-keys that are unique to that node.
3. Compare each node with at most two of its bucket leaders. This connects nearly every group, regardless of size.
4. Fully resolve buckets that still span multiple components. Small buckets use pairwise comparison across components.
   Oversized buckets, caused by shared boilerplate, use an exact prefix filter on their members' rarest shingles.
5. If even the rarest shingles are common, as in pages from one template, compare sketches in blocks: first to find
   each node's nearest neighbours, then exhaustively across the remaining components.

Every edge is verified against the full texts, and banding is the only source of false negatives. The one expensive
case is a large set of texts that all fall just below the threshold, since all of its blocks must be compared pairwise.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs, unique_column_name
from snapledger.llm.frames import row_key, spool, utf8, expand_struct
from snapledger.llm.minhash import SIGNATURE_COLUMNS, SKETCH_WORDS, SimilarityConfig
from snapledger.llm.prefix_filter import (
    PrefixFilter,
    side,
    filter_cross_component_postings,
)
from snapledger.llm.runtime import map_slices
from snapledger.llm.union_find import finish_remainder
from snapledger.operators.components import with_components
from snapledger.operators.skew import join_lookup, join_summary, min_by_key

# Above this limit, a bucket (by "members") is oversized and a posting list (by "rivals") is dense.
# For all other buckets and lists, it bounds the number of candidate pairs per member.
SMALL_BUCKET = 12


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. ``component_id`` is
    the smallest id in the row's connected component, and ``kept`` is true if that is the row's own id.

    A text that is null or has no words has no shingles and matches nothing. Rows that share an id are evaluated
    independently on their own texts. A row with a null id is matched like any other, but is kept only if every id in
    its group is null. Other columns are ignored.
    """
    labelled = _DuplicateSearch(docs, similarity, id_column, text).labelled_rows()
    return labelled.selectExpr(
        "key.id AS doc_id",
        "size AS n_shingles",
        "component_id",
        "key.id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group of :func:`near_duplicate_groups`.

    The retained row has the smallest id in its group and keeps all its columns. Rows without words are dropped only
    if they duplicate both the id and the text of another row.
    """
    key_col = unique_column_name(docs, "_key")
    copies_col = unique_column_name(docs, "_copies")
    labelled = _DuplicateSearch(docs, similarity, id_column, text).labelled_rows()
    groups = labelled.filter("key.id <=> component_id").groupBy(
        "component", F.when(F.isnull("component"), F.col("key"))
    )
    canonical = groups.agg(
        F.min("key").alias(key_col), F.count("*").alias(copies_col)
    ).select(key_col, copies_col)
    # Join back only the keys that need action: rows to drop, and canonical rows that may occur more than once.
    copy_counts = (
        canonical.union(labelled.selectExpr("key", "0L"))
        .groupBy(key_col)
        .agg(F.max(copies_col).alias(copies_col))
    )
    joined = join_summary(
        docs.withColumn(key_col, row_key(id_column, text)),
        copy_counts.filter(F.col(copies_col) != 1),
        [key_col],
    )
    deduplicated = joined.filter(F.col(copies_col) > 1).dropDuplicates([key_col])
    return (
        joined.filter(F.isnull(copies_col))
        .union(deduplicated)
        .drop(key_col, copies_col)
    )


class _DuplicateSearch:
    """Intermediate tables for one near-duplicate search. Node pairs are stored in columns ``a`` and ``b``."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, id_column: str, text: str
    ):
        self._spark = docs.sparkSession
        self._similarity = similarity
        self._filter = PrefixFilter(similarity.percent)
        self._texts = docs.select(
            row_key(id_column, text).alias("key"), utf8(text).alias("text")
        )
        signature = map_slices(
            self._spark,
            similarity.signatures,
            F.col("text"),
            SIGNATURE_COLUMNS,
            1 << 20,
        )
        self._signed = spool(
            expand_struct(self._texts, signature).drop("text"), "signatures"
        )
        signature_aggs = {
            name: f"first({name})" for name in ("size", "halves", "sketch")
        }
        distinct_sets = (
            self._signed.filter("size > 0")
            .groupBy("digest")
            .agg(*aliased_exprs(key="min(key)", id="min(key.id)", **signature_aggs))
        )
        self._nodes = spool(
            distinct_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )

    def labelled_rows(self) -> DataFrame:
        """Return each row's ``key``, ``size``, ``component`` (null if it has no shingles) and ``component_id``."""
        candidate_nodes = self._with_shared_halves()
        nodes = _assign_components(
            self._nodes.select("node", "digest", "id"),
            "node",
            self._leader_links(candidate_nodes),
        )
        nodes = self._settled(nodes, candidate_nodes)
        min_ids = nodes.groupBy("component").agg(F.min("id").alias("least"))
        labels = join_lookup(
            nodes.select("digest", "component"), min_ids, ["component"]
        )
        labelled = self._signed.select("key", "size", "digest").join(
            labels, "digest", "left"
        )
        return labelled.selectExpr(
            "key", "size", "component", "coalesce(least, key.id) AS component_id"
        )

    def _with_shared_halves(self) -> DataFrame:
        """Return the nodes that could share a bucket with another node, with their shared half-keys in ``halves``."""
        half_keys = self._nodes.select("node", F.explode("halves").alias("half"))
        shared_keys = (
            half_keys.groupBy("half").count().filter("count > 1").select("half")
        )
        grouped = join_lookup(half_keys, shared_keys, ["half"], "inner").groupBy("node")
        candidate_nodes = grouped.agg(
            F.sort_array(F.collect_list("half")).alias("halves")
        )
        return spool(candidate_nodes.filter("size(halves) > 1"), "halves")

    def _leader_links(self, candidate_nodes: DataFrame) -> DataFrame:
        """Return verified edges from each node to the most representative and the nearest of its bucket leaders.

        A bucket's leader is the member with the most shared half-keys. Among edited copies, it is the least edited.
        """
        members = _explode_buckets(
            candidate_nodes.selectExpr(
                "*", "hash(node) - shiftleft(bigint(size(halves)), 32) AS oddness"
            )
        )
        leaders = members.groupBy("bucket").agg(
            *aliased_exprs(b="min_by(node, oddness)", oddness="min(oddness)")
        )
        leader_pairs = join_lookup(
            members.selectExpr("bucket", "node AS a"), leaders, ["bucket"], "inner"
        )
        leader_pairs = self._plausible(
            leader_pairs.filter("a <> b").select("a", "b", "oddness").distinct()
        )
        best_leaders = leader_pairs.groupBy("a").agg(
            *aliased_exprs(
                picks="array_distinct(array(min_by(b, oddness), min_by(b, apart)))"
            )
        )
        pairs = spool(best_leaders.select("a", F.explode("picks").alias("b")), "pairs")
        return self._judged(pairs, self._texts_of(_distinct_pair_nodes(pairs))).filter(
            "linked"
        )

    def _settled(self, nodes: DataFrame, candidate_nodes: DataFrame) -> DataFrame:
        """Return ``nodes`` after merging all components connected by a matching pair within a bucket."""
        members = _explode_buckets(_with_component(candidate_nodes, nodes))
        bucket_stats = members.groupBy("bucket").agg(
            *aliased_exprs(members="count(*)", mixed="min(component) < max(component)")
        )
        unresolved = spool(
            join_lookup(members, bucket_stats.filter("mixed"), ["bucket"], "inner"),
            "buckets",
        )
        small_buckets = unresolved.filter(f"members <= {SMALL_BUCKET}")
        bucket_pairs = side(small_buckets, "a", "bucket").join(
            side(small_buckets, "b", "bucket"), "bucket"
        )
        pairs = bucket_pairs.filter("of_a < of_b").drop("bucket")
        large_bucket_nodes = unresolved.filter(f"members > {SMALL_BUCKET}").select(
            "node", "component"
        )
        if large_bucket_nodes.isEmpty():
            return self._merged(nodes, self._plausible(pairs.distinct()))

        hashes = map_slices(
            self._spark, self._similarity.hashed_sets, F.col("text"), "array<long>"
        ).alias("hashes")
        shingle_sets = spool(
            self._texts_of(large_bucket_nodes.distinct()).select(
                "node", "component", hashes
            ),
            "sets",
        )
        postings = self._filter.postings(shingle_sets)
        is_dense = F.col("rivals") > SMALL_BUCKET
        pairs = pairs.unionByName(self._filter.listed_pairs(postings.filter(~is_dense)))
        pairs = self._plausible(pairs.distinct())
        if postings.filter(is_dense).isEmpty():
            return self._merged(nodes, pairs)

        dense_postings = postings.filter(is_dense).join(
            self._nodes.select("node", "sketch"), "node"
        )
        nodes = self._merged(
            nodes, pairs.unionByName(self._filter.nearest_pairs(dense_postings))
        )
        return self._merged(
            nodes,
            self._filter.close_pairs(
                filter_cross_component_postings(_with_component(dense_postings, nodes))
            ),
        )

    def _merged(self, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify ``pairs`` against the full texts and return ``nodes`` with the matching components merged."""
        pairs = spool(pairs, "pairs")
        if pairs.isEmpty():
            return nodes

        # One edge is enough to merge two components, so verify their closest pair first and the rest only if it fails.
        texts = self._texts_of(_distinct_pair_nodes(pairs))
        component_cols = ["of_a", "of_b"]
        closest = min_by_key(pairs, component_cols, ["apart", "a", "b"])
        first_pass = spool(self._judged(closest, texts), "links")
        unmatched = first_pass.filter("NOT linked").selectExpr(
            *component_cols, "struct(a, b) AS tried"
        )
        second_pass = self._judged(
            pairs.join(unmatched, component_cols)
            .filter("struct(a, b) <> tried")
            .drop("tried"),
            texts,
        )
        component_edges = (
            first_pass.unionByName(second_pass)
            .filter("linked")
            .selectExpr("of_a AS a", "of_b AS b")
        )
        return _assign_components(
            nodes.withColumnRenamed("component", "part"), "part", component_edges
        ).drop("part")

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Prune candidate pairs by set size and sketch, and add ``apart``, a lower bound on their set difference."""
        percent = self._similarity.percent
        with_sketches = pairs
        for endpoint in "ab":
            sketches = self._nodes.selectExpr(
                f"node AS {endpoint}",
                f"size AS size_{endpoint}",
                f"sketch AS sketch_{endpoint}",
            )
            with_sketches = with_sketches.join(sketches, endpoint)
        hamming_distance = " + ".join(
            f"bit_count(sketch_a[{word}] ^ sketch_b[{word}])"
            for word in range(SKETCH_WORDS)
        )
        min_distance = f"greatest(abs(size_a - size_b), {hamming_distance})"
        candidates = with_sketches.filter(
            f"{min_distance} * {100 + percent} <= (size_a + size_b) * {100 - percent}"
        )
        return candidates.selectExpr(*pairs.columns, f"{min_distance} AS apart")

    def _texts_of(self, nodes: DataFrame) -> DataFrame:
        """Add one representative ``text`` to each of the distinct ``nodes``."""
        node_keys = nodes.join(self._nodes.select("node", "key"), "node")
        node_texts = join_summary(self._texts, node_keys, ["key"], "inner")
        return spool(
            node_texts.groupBy(*nodes.columns).agg(F.first("text").alias("text")),
            "texts",
        )

    def _judged(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Add a ``linked`` flag that is true if a pair's full texts are near-duplicates."""
        is_match = self._similarity.links
        with_texts = pairs

        @F.arrow_udf("boolean")
        def verify_pairs(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
            return pa.array(
                [
                    is_match(a.as_py(), b.as_py())
                    for a, b in zip(texts_a, texts_b, strict=True)
                ],
                pa.bool_(),
            )

        for endpoint in "ab":
            with_texts = with_texts.join(
                texts.selectExpr(f"node AS {endpoint}", f"text AS text_{endpoint}"),
                endpoint,
            )
        return with_texts.select(
            *pairs.columns, verify_pairs("text_a", "text_b").alias("linked")
        )


def _assign_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    return spool(
        with_components(nodes, node_col, edges, finish_remainder), "components"
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and LSH table.

    Each half-key encodes its hash collection, so a sorted pair identifies both the table and the bucket key.
    """
    first_halves = nodes.selectExpr("*", "posexplode(halves) AS (place, first)")
    pairs = first_halves.selectExpr(
        "*", "explode(slice(halves, place + 2, size(halves))) AS second"
    )
    return pairs.select(
        *nodes.drop("halves").columns, F.xxhash64("first", "second").alias("bucket")
    )


def _with_component(df: DataFrame, nodes: DataFrame) -> DataFrame:
    return df.drop("component").join(nodes.select("node", "component"), "node")


def _distinct_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
