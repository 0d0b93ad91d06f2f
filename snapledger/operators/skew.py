"""Skew-resistant aggregations and joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import unique_column_name, struct_sql
from snapledger.session import freeze, is_small

BROADCAST_ROWS = 500_000
NUM_SALTS = 8


def max_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``order_by`` and ``extra_cols`` from the row with the highest ``order_by`` per key. Nulls sort lowest.

    Partial aggregation limits the shuffle to one row per key per task, regardless of skew.
    """
    return _pick("max", rows, keys, order_by, extra_cols)


def min_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`max_by_key`, but select the row with the lowest ``order_by``."""
    return _pick("min", rows, keys, order_by, extra_cols)


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a narrow, one-row-per-key summary on low-cardinality keys, such as a database or a run.

    The optimizer estimates an aggregate of a large table as large, and would shuffle ``rows`` before runtime
    statistics are available. Such a summary is therefore materialized and counted first, and broadcast if it has at
    most ``BROADCAST_ROWS`` rows. Otherwise ``rows`` is salted by the ``spread_by`` columns and the summary is
    replicated per salt value; adaptive query execution (AQE) splits any remaining skewed partitions.
    """
    if not is_small(summary):
        summary = freeze(summary)
        if summary.count() <= BROADCAST_ROWS:
            return rows.join(F.broadcast(summary), list(keys), how)
    if not spread_by:
        return join_lookup(rows, summary, keys, how)
    salt_col = unique_column_name(rows, "_salt")
    salted_df = rows.selectExpr(
        "*", f"pmod(hash({', '.join(spread_by)}), {NUM_SALTS}) AS {salt_col}"
    )
    replicated_df = summary.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS {salt_col}"
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a one-row-per-key aggregate of any size to ``rows``, which may have a hot key.

    AQE optimizes a skewed join only if both sides come directly from a shuffle, and an aggregate on
    the join keys does not. Adding a hash of the keys to the join forces a separate shuffle of the lookup.
    """
    dtypes = dict(rows.dtypes)
    hash_col = unique_column_name(rows, "_key_hash")
    hash_expr = "xxhash64({}) AS {}".format(
        ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys), hash_col
    )
    return (
        rows.selectExpr("*", hash_expr)
        .join(lookup.selectExpr("*", hash_expr), [hash_col, *keys], how)
        .drop(hash_col)
    )


def _pick(
    how: str,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_cols: Sequence[str],
) -> DataFrame:
    columns = [
        name for name in dict.fromkeys([*order_by, *extra_cols]) if name not in keys
    ]
    return (
        rows.groupBy(*keys)
        .agg(F.expr(f"{how}({struct_sql(columns)}) AS _pick"))
        .selectExpr(*keys, "_pick.*")
    )
