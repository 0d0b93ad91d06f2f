"""Split large workloads into cost-balanced shards or fixed-size batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapledger.functions.sql import aliased_exprs, partition_by
from snapledger.operators.ordered import GroupedRows, RunningAggregate
from snapledger.operators.skew import join_summary

_BYTES_PER_GIGABYTE = 10**9


@dataclass(frozen=True)
class CostModel:
    """Sharding cost model in which a row costs 1 plus ``per_gigabyte`` for every 10^9 bytes.

    There is one shard per ``rows_per_shard`` rows, up to ``max_shards``.
    """

    per_gigabyte: int
    rows_per_shard: int
    max_shards: int


# Default cost models for copying and publishing objects, and the default number of statements per batch.
COPY_COST = CostModel(per_gigabyte=8, rows_per_shard=16, max_shards=32)
PUBLISH_COST = CostModel(per_gigabyte=1, rows_per_shard=32, max_shards=32)
BATCH_ROWS = 16


def balanced_shards(
    df: DataFrame,
    size_col: str,
    tiebreakers: Sequence[str],
    model: CostModel,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Split each group by cumulative cost, adding a 1-based ``shard`` and ``size_bytes`` (0 if null or negative).

    Rows are assigned in ascending size order, so an expensive row may leave gaps in the shard numbers. Costs are
    integers scaled by 10^9, so shard boundaries do not depend on floating-point arithmetic.
    """
    with_cost = df.selectExpr(
        "*", f"greatest({size_col}, 0L) AS size_bytes"
    ).selectExpr(
        "*",
        f"{_BYTES_PER_GIGABYTE} + {model.per_gigabyte:d} * CAST(size_bytes AS decimal(19, 0)) AS _cost",
    )
    totals = with_cost.groupBy(*keys).agg(
        *aliased_exprs(_total="struct(count(*) AS row_count, sum(_cost) AS cost)")
    )
    cumulative = GroupedRows(keys).before(
        with_cost, ["size_bytes", *tiebreakers], _spent=RunningAggregate("sum", "_cost")
    )
    if keys:
        cumulative = join_summary(cumulative, totals, keys, spread_by=tiebreakers)
    else:
        cumulative = cumulative.withColumn("_total", totals.scalar())
    num_shards = f"least((_total.row_count - 1) div {model.rows_per_shard:d} + 1, {model.max_shards:d})"
    shard = f"CAST({num_shards} * (coalesce(_spent, 0) + _cost) div (_total.cost + {_BYTES_PER_GIGABYTE}) + 1 AS int)"
    return cumulative.selectExpr(*df.columns, "size_bytes", f"{shard} AS shard")


def shard_load(sharded: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return row and byte counts per non-empty shard of :func:`balanced_shards`, with its group's shard count."""
    return (
        sharded.groupBy(*keys, "shard")
        .agg(
            *aliased_exprs(
                object_count="count(*)",
                total_bytes="sum(size_bytes)",
                largest_bytes="max(size_bytes)",
            )
        )
        .selectExpr(
            "*", f"CAST(count(*) OVER ({partition_by(keys)}) AS int) AS shards_used"
        )
    )


def fixed_batches(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    batch_size: int = BATCH_ROWS,
) -> DataFrame:
    """Assign each group's rows to consecutive batches, adding 0-based ``batch`` and ``batch_position`` columns."""
    return (
        GroupedRows(keys)
        .before(df, order, _earlier=RunningAggregate("sum", "1"))
        .selectExpr(
            *df.columns,
            f"coalesce(_earlier, 0) div {batch_size:d} AS batch",
            f"CAST(coalesce(_earlier, 0) % {batch_size:d} AS int) AS batch_position",
        )
    )
