"""Running aggregates, medians and as-of joins over groups of any size.

A SQL window processes an entire group in one task. To avoid that skew, large groups are range-partitioned into
consecutive *slices*. Each slice is scanned independently, then combined with one summary row per preceding slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs, partition_by, struct_sql
from snapledger.operators.skew import join_lookup
from snapledger.session import freeze

LARGEST_WINDOW = 50_000
MOST_GROUPS_SET_APART = 1000

# SQL templates that merge a slice's running aggregate with that of all preceding slices; either may be null.
_COMBINE = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


class RunningAggregate(NamedTuple):
    """An aggregate function and the SQL expression it is applied to.

    To find the nearest row that has a value, use ``max`` or ``min`` of a struct that starts with the sort columns.
    """

    function: Literal["sum", "max", "min"]
    value: str


@dataclass(frozen=True)
class GroupedRows:
    """Window operations over rows grouped by ``keys``. If ``sliced``, large groups are split across tasks."""

    keys: Sequence[str]
    sliced: bool = True

    def before(
        self, rows: DataFrame, order: Sequence[str], **columns: RunningAggregate
    ) -> DataFrame:
        """Add aggregates over the preceding rows in each group; null for the first row."""
        return self._scan(rows, _Frame(order), columns)

    def after(
        self, rows: DataFrame, order: Sequence[str], **columns: RunningAggregate
    ) -> DataFrame:
        """Add aggregates over the following rows in each group; null for the last row."""
        return self._scan(rows, _Frame(order, "DESC"), columns)

    def below(
        self, rows: DataFrame, number: str, **columns: RunningAggregate
    ) -> DataFrame:
        """Add aggregates over the group's rows with a strictly lower value in the integer column ``number``."""
        return self._scan(rows, _Frame([number], unit="RANGE"), columns)

    def with_size(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the group's row count."""
        if not self.sliced:
            return rows.selectExpr(
                "*", f"count(*) OVER ({partition_by(self.keys)}) AS {name}"
            )
        return join_lookup(
            rows, rows.groupBy(*self.keys).agg(F.count("*").alias(name)), self.keys
        )

    def with_median(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add the group's exact median of a non-null column, averaging the two middle values for an even count."""
        if not self.sliced:
            return rows.selectExpr(
                "*", f"median({column}) OVER ({partition_by(self.keys)}) AS {name}"
            )
        ranked = freeze(
            self.before(rows, [column], _lower=RunningAggregate("sum", "1"))
        )
        middle = self.with_size(ranked, "_size").filter(
            "coalesce(_lower, 0) IN ((_size - 1) div 2, _size div 2)"
        )
        return join_lookup(
            ranked.drop("_lower"),
            middle.groupBy(*self.keys).agg(F.avg(column).alias(name)),
            self.keys,
        )

    def _scan(
        self, rows: DataFrame, frame: "_Frame", columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        if not self.sliced:
            return rows.selectExpr("*", *frame.windows(self.keys, columns))

        # Range boundaries come from a random sample, so materialize the slices before reading them twice.
        # When tie order does not matter, a hash tiebreaker lets a long run of ties span partitions.
        tiebreakers = [F.xxhash64(*rows.columns)] if frame.unit == "ROWS" else []
        partitioned = rows.repartitionByRange(*self.keys, *frame.order, *tiebreakers)
        slices = freeze(partitioned.withColumn("_slice", F.spark_partition_id()))

        # Wrap the join keys in a struct to make the join null-safe.
        slice_keys = [*self.keys, "_slice"]
        join_key = f"{struct_sql(slice_keys)} AS _piece"
        prefix_aggs = {
            f"_carried_{name}": RunningAggregate(function, name)
            for name, (function, _) in columns.items()
        }
        prefix_totals = (
            slices.groupBy(*slice_keys)
            .agg(
                *aliased_exprs(
                    **{
                        name: f"{function}({value})"
                        for name, (function, value) in columns.items()
                    }
                )
            )
            .selectExpr(
                join_key,
                *_Frame(["_slice"], frame.direction).windows(self.keys, prefix_aggs),
            )
            .dropna("all", subset=list(prefix_aggs))
        )
        total_exprs = (
            f"{_COMBINE[function].format(name, prefix_col)} AS {name}"
            for prefix_col, (function, name) in prefix_aggs.items()
        )
        scanned = slices.selectExpr("*", join_key, *frame.windows(slice_keys, columns))
        # At most one group spans each boundary, so the broadcast has fewer rows than there are shuffle partitions.
        return scanned.join(F.broadcast(prefix_totals), "_piece", "left").selectExpr(
            *rows.columns, *total_exprs
        )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[GroupedRows, DataFrame], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to all groups, limiting slicing overhead to those with over ``LARGEST_WINDOW`` rows.

    If there are more than ``MOST_GROUPS_SET_APART`` such groups, every group is sliced.

    Args:
        sized_by: Used instead of ``rows`` to measure group sizes. It should be cheaper to read and must have at
            least as many rows per group.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    group_sizes = (
        (rows if sized_by is None else sized_by).groupBy(F.expr(key_hash)).count()
    )
    hot_keys = [
        key
        for key, _ in group_sizes.filter(f"count > {LARGEST_WINDOW}").take(
            MOST_GROUPS_SET_APART + 1
        )
    ]
    if not hot_keys or len(hot_keys) > MOST_GROUPS_SET_APART:
        return transform(GroupedRows(keys, sliced=bool(hot_keys)), rows)
    is_hot_key = F.expr(key_hash).isin(hot_keys)
    return transform(
        GroupedRows(keys, sliced=False), rows.filter(~is_hot_key)
    ).unionByName(transform(GroupedRows(keys), rows.filter(is_hot_key)))


def asof_join_forward(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    asof_col: str,
    right_cols: Sequence[str],
    strict: bool,
) -> DataFrame:
    """Forward as-of join: add ``match``, the smallest ``right_cols`` struct with the same keys at or after ``asof_col``.

    The first of ``right_cols`` is compared with ``asof_col``, and neither may be null. If ``strict``, exact matches
    are excluded. Both sides are unioned into one ordered sequence, so the work is linear, whereas an inequality
    join would produce every pair of rows per key.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    left_rows = rows.selectExpr(
        *keys,
        f"{asof_col} AS _at",
        f"{strict} AS _last",
        f"{struct_sql(non_key_cols)} AS _row",
    )
    right_rows = right.selectExpr(
        *keys,
        f"{right_cols[0]} AS _at",
        f"{not strict} AS _last",
        f"{struct_sql(right_cols)} AS _offer",
    )

    def find_next_match(groups: GroupedRows, merged: DataFrame) -> DataFrame:
        return groups.after(
            merged, ["_at", "_last"], match=RunningAggregate("min", "_offer")
        )

    matched = apply_per_group(
        left_rows.unionByName(right_rows, allowMissingColumns=True),
        keys,
        find_next_match,
    )
    return matched.filter("_row IS NOT NULL").selectExpr(*keys, "_row.*", "match")


class _Frame(NamedTuple):
    """A window frame covering all rows that precede the current row in the given order."""

    order: Sequence[str]
    direction: Literal["ASC", "DESC"] = "ASC"
    unit: Literal["ROWS", "RANGE"] = "ROWS"

    def windows(
        self, keys: Sequence[str], columns: dict[str, RunningAggregate]
    ) -> list[str]:
        order = ", ".join(f"{column} {self.direction}" for column in self.order)
        window_spec = f"{partition_by(keys)} ORDER BY {order} {self.unit} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return [
            f"{function}({value}) OVER ({window_spec}) AS {name}"
            for name, (function, value) in columns.items()
        ]
