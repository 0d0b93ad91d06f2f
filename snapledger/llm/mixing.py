"""Mix data sources to target weights using deterministic hash-based sampling.

A source's target is a number of full epochs plus a remainder, which is filled by the documents whose hash is below a
threshold. A histogram of sizes per hash bucket locates the bucket containing that threshold, and only that bucket is
re-aggregated at a finer granularity. Documents are never sorted, and a source of any size is spread over all buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs, unique_column_name
from snapledger.llm.frames import column, expand_struct
from snapledger.operators.ordered import GroupedRows, RunningAggregate
from snapledger.operators.skew import join_summary
from snapledger.session import freeze, union_all

HASH_BITS = 60


@dataclass(frozen=True)
class Mixer:
    """Computes how many times each document is sampled in a data mix.

    A null source is treated as a regular source, and a null or negative size counts as 0. Rows with the same id and
    size are included or excluded together. Sampling depends only on the rows and the ``seed``, not on row order or
    partitioning. The input is scanned more than once, so it should be a materialised table.

    Attributes:
        max_epochs: The maximum number of times a document can be sampled.
        bucket_bits: Each histogram splits a hash range into ``2 ** bucket_bits`` buckets.
        size: The column containing each document's token or word count.
    """

    max_epochs: int = 3
    seed: int = 0
    bucket_bits: int = 12
    id_column: str = "doc_id"
    source: str = "source"
    size: str = "size"

    def plan(
        self, docs: DataFrame, weights: DataFrame, budgets: Sequence[float] = (1.0,)
    ) -> DataFrame:
        """Compute ``source_size``, ``target``, full ``epochs`` and hash ``threshold`` per ``source`` and ``budget``.

        A budget is a multiple of the total corpus size. It is allocated by weight, and whatever a source cannot supply
        within ``max_epochs`` is redistributed to the others. Each source ends up within half a document of its rounded
        target. Mixes are nested: a larger budget samples every document at least as often as a smaller one.

        Args:
            weights: Columns ``source`` and ``weight``. A source without a positive weight is not sampled. If a source
                has several weights, the maximum is used.
        """
        if (
            self.max_epochs < 1
            or self.bucket_bits < 1
            or not budgets
            or min(budgets) < 0
        ):
            raise ValueError(
                "max_epochs and bucket_bits must be positive, and budgets given and not negative"
            )
        hashed = docs.select(
            self._key().alias("key"),
            self._hash().alias("hash"),
            self._size().alias("size"),
        )
        max_weights = weights.groupBy(_null_safe_key(F.col("source")).alias("key")).agg(
            *aliased_exprs(weight="max(double(weight))")
        )
        sizes = hashed.groupBy("key").agg(*aliased_exprs(source_size="sum(size)"))
        sources = freeze(
            sizes.join(max_weights, "key", "left").withColumn(
                "weight", F.expr("greatest(weight, 0)")
            )
        )
        total_size = sources.agg(F.sum("source_size")).first()[0] or 0
        targets = union_all(
            self._targets(sources, budget, total_size)
            for budget in sorted(set(budgets))
        )
        thresholds = self._thresholds(
            hashed, targets.filter("wanted > 0").select("key", "budget", "wanted")
        )
        return targets.join(thresholds, ["key", "budget"], "left").selectExpr(
            "key.source",
            "budget",
            "source_size",
            "target",
            "epochs",
            "coalesce(threshold, 0) AS threshold",
        )

    def assign(
        self, docs: DataFrame, plan: DataFrame, budget: float = 1.0
    ) -> DataFrame:
        """Add each row's number of ``copies``, and its source's ``source_size`` and ``target``.

        All rows are preserved, and existing columns with these names are overwritten. All three are 0 if the source or
        budget is missing from the plan.
        """
        key_col = unique_column_name(docs, "_key")
        plan_col = unique_column_name(docs, "_share")
        budget_plan = plan.filter(F.col("budget") == float(budget)).select(
            _null_safe_key(F.col("source")).alias(key_col),
            F.struct("source_size", "target", "epochs", "threshold").alias(plan_col),
        )
        hash_col = unique_column_name(docs, "_hash")
        keyed = docs.withColumns({key_col: self._key(), hash_col: self._hash()})
        fields = {
            "source_size": F.col(plan_col)["source_size"],
            "target": F.col(plan_col)["target"],
            "copies": F.col(plan_col)["epochs"]
            + (F.col(hash_col) < F.col(plan_col)["threshold"]).cast("long"),
        }
        assignment = F.struct(
            *(F.coalesce(value, F.lit(0)).alias(name) for name, value in fields.items())
        )
        return expand_struct(
            join_summary(keyed, budget_plan, [key_col], spread_by=[hash_col]),
            assignment,
        ).drop(key_col, plan_col, hash_col)

    def draw(self, docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
        """Build the mix by exploding the output of :meth:`assign` into one row per copy, with a 1-based ``epoch``."""
        sampled = self.assign(docs, plan, budget).filter("copies > 0")
        return sampled.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))

    def _targets(self, sources: DataFrame, budget: float, total_size: int) -> DataFrame:
        """Allocate the budget by water-filling: raise the size per unit weight until uncapped sources fill the rest."""
        capacity = F.col("source_size").cast("double") * self.max_epochs
        scale = 0.0
        while True:
            capped = F.col("weight") * scale >= capacity
            capped_size, uncapped_weight = sources.agg(
                F.sum(F.when(capped, capacity)), F.sum(F.when(~capped, F.col("weight")))
            ).first()
            if (
                not uncapped_weight
                or (
                    next_scale := (budget * total_size - (capped_size or 0))
                    / uncapped_weight
                )
                <= scale
            ):
                break
            scale = next_scale
        rounded_target = "bigint(round(target))"
        epoch_size = "greatest(source_size, 1)"
        return sources.withColumns(
            {
                "budget": F.lit(float(budget)),
                "target": F.least(capacity, F.col("weight") * scale),
            }
        ).select(
            "*",
            *aliased_exprs(
                epochs=f"{rounded_target} div {epoch_size}",
                wanted=f"{rounded_target} % {epoch_size}",
            ),
        )

    def _thresholds(self, hashed: DataFrame, remainders: DataFrame) -> DataFrame:
        """Find each remainder's hash threshold by refining its boundary bucket until it contains a single hash.

        That hash is included if doing so leaves the sampled size at least as close to the target.
        """
        pending = remainders.withColumn("parent", F.lit(0).cast("long"))
        resolved = []
        shift = HASH_BITS
        while True:
            parent_shift = shift
            shift = max(shift - self.bucket_bits, 0)
            hashed = hashed.withColumn("parent", F.shiftright("hash", parent_shift))
            if resolved:
                boundaries = pending.select("key", "parent").distinct()
                hashed = freeze(
                    join_summary(
                        hashed,
                        boundaries,
                        ["key", "parent"],
                        "left_semi",
                        spread_by=["hash"],
                    )
                )
            histogram = (
                hashed.groupBy(
                    "key", "parent", F.shiftright("hash", shift).alias("bucket")
                )
                .agg(
                    *aliased_exprs(
                        size="sum(size)", lowest="min(hash)", highest="max(hash)"
                    )
                )
                .selectExpr(
                    "*",
                    "sum(size) OVER (PARTITION BY key, parent ORDER BY bucket) - size AS before",
                )
            )
            boundary = freeze(
                pending.join(histogram, ["key", "parent"])
                .withColumn("wanted", F.expr("wanted - before"))
                .filter("wanted BETWEEN 1 AND size")
            )
            threshold_sql = "lowest + int(2 * wanted >= size) AS threshold"
            resolved.append(
                boundary.filter("lowest = highest").selectExpr(
                    "key", "budget", threshold_sql
                )
            )
            pending = boundary.filter("lowest < highest").selectExpr(
                "key", "budget", "wanted", "bucket AS parent"
            )
            if pending.isEmpty():
                return union_all(resolved)

    def _key(self) -> Column:
        return _null_safe_key(column(self.source))

    def _size(self) -> Column:
        return F.greatest(column(self.size).cast("long"), F.lit(0))

    def _hash(self) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), column(self.id_column), self._size()),
            64 - HASH_BITS,
        )


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct sources, ordered by code point with nulls last."""
    sources = docs.select(column(source).cast("string").alias("source")).distinct()
    ranked = GroupedRows([]).before(
        sources.selectExpr("source", "source IS NULL AS unnamed"),
        ["unnamed", "source"],
        place=RunningAggregate("sum", "1"),
    )
    weight_index = (F.coalesce("place", F.lit(0)) % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def _null_safe_key(source: Column) -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return F.struct(source.cast("string").alias("source"))
