"""Tests that sliced group operations match a Python reference and spread skewed groups across tasks."""

from functools import partial
from random import Random
from statistics import median

import pytest

from snapledger.operators import ordered
from snapledger.operators.ordered import (
    GroupedRows,
    RunningAggregate,
    asof_join_forward,
    apply_per_group,
)
from snapledger.operators.sharding import CostModel, balanced_shards, shard_load
from snapledger.operators.skew import max_by_key, join_lookup, join_summary, min_by_key
from snapledger.session import freeze, create_small_df
from tests.compare import get_final_plan, rows


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return events with a hot key, a null key, several small groups and a long range of null values."""
    rng = Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b", "z"]
    return [
        (rng.choice(keys), ts, None if 100 < ts < 300 else rng.randrange(-9, 9))
        for ts in range(400)
    ]


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("side", ["before", "after"])
def test_running_aggregates_match_reference(spark, many_slices, events, sliced, side):
    df = create_small_df(spark, events, "key string, at int, value int")
    aggregates = {
        name: RunningAggregate(name, "value") for name in ("sum", "max", "min")
    }
    result_df = getattr(GroupedRows(["key"], sliced), side)(df, ["at"], **aggregates)

    def compute_expected(key: str | None, ts: int) -> tuple:
        values = [
            v
            for k, t, v in events
            if k == key and v is not None and (t < ts if side == "before" else t > ts)
        ]
        return (
            (ts, sum(values), max(values), min(values))
            if values
            else (ts, None, None, None)
        )

    assert rows(result_df, "at", "sum", "max", "min") == [
        compute_expected(key, ts) for key, ts, _ in events
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_medians_match_reference(spark, many_slices, events, sliced):
    non_null_rows = [
        (key, float(value)) for key, _, value in events if key and value is not None
    ] + [("two", 1.0), ("two", 2.0)]
    result_df = GroupedRows(["key"], sliced).with_median(
        create_small_df(spark, non_null_rows, "key string, value double"),
        "value",
        "middle",
    )
    assert rows(result_df) == sorted(
        (key, value, median(v for k, v in non_null_rows if k == key))
        for key, value in non_null_rows
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_below_excludes_ties(spark, many_slices, sliced):
    tied_df = spark.range(300).selectExpr("id", "id % 2 AS key", "id div 30 AS level")
    result_df = GroupedRows(["key"], sliced).below(
        tied_df, "level", lower=RunningAggregate("sum", "1")
    )
    assert rows(result_df, "id", "lower") == [
        (row_id, row_id // 30 * 15 or None) for row_id in range(300)
    ]


@pytest.mark.parametrize(
    ("strict", "qualifies"), [(True, int.__gt__), (False, int.__ge__)]
)
def test_asof_join_forward_matches_reference(spark, many_slices, strict, qualifies):
    rng = Random(5)
    left_rows = [
        (rng.choice("aaabc"), rng.randrange(30), row_id) for row_id in range(80)
    ]
    right_rows = [
        (rng.choice("aaabd"), rng.randrange(30), row_id) for row_id in range(80)
    ]
    left_df, right_df = (
        create_small_df(spark, side, "key string, at int, number int")
        for side in (left_rows, right_rows)
    )
    assert rows(
        asof_join_forward(left_df, right_df, ["key"], "at", ["at", "number"], strict),
        "number",
        "match",
    ) == [
        (
            row_id,
            min(
                ((t, n) for k, t, n in right_rows if k == key and qualifies(t, ts)),
                default=None,
            ),
        )
        for key, ts, row_id in left_rows
    ]


@pytest.mark.parametrize(
    ("largest_window", "set_apart", "sliced_sizes"),
    [(4, 9, []), (2, 9, [3, 4]), (2, 1, [1, 2, 3, 4])],
)
def test_only_large_groups_are_sliced(
    spark, monkeypatch, largest_window, set_apart, sliced_sizes
):
    monkeypatch.setattr(ordered, "LARGEST_WINDOW", largest_window)
    monkeypatch.setattr(ordered, "MOST_GROUPS_SET_APART", set_apart)
    sizes = [(size,) for size in range(5) for _ in range(size)]
    flagged_df = apply_per_group(
        create_small_df(spark, sizes, "size int"),
        ["size"],
        lambda groups, df: df.selectExpr("*", f"{groups.sliced} AS s"),
    )
    assert rows(flagged_df) == [(size, size in sliced_sizes) for (size,) in sizes]


def test_tied_rows_are_distributed_across_slices(spark, many_slices, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ordered,
        "freeze",
        lambda df: materialized_dfs.append(freeze(df)) or materialized_dfs[-1],
    )
    tied_df = spark.range(8000).selectExpr(
        "id", "id div 8000 AS key", "id div 8000 AS at"
    )
    numbered_df = GroupedRows(["key"]).before(
        tied_df, ["at"], earlier=RunningAggregate("sum", "1")
    )
    assert rows(numbered_df, "coalesce(earlier, 0)") == [
        (index,) for index in range(8000)
    ]
    assert (
        max(size for _, size in rows(materialized_dfs[0].groupBy("_slice").count()))
        < 2000
    )


def test_min_and_max_by_key_sort_nulls_first_and_preserve_null_values(spark):
    df = create_small_df(
        spark,
        [("k", None, "low"), ("k", 2, None), ("k", 1, "middle")],
        "key string, at int, note string",
    )
    assert rows(max_by_key(df, ["key"], ["at"], ["note"])) == [("k", 2, None)]
    assert rows(min_by_key(df, ["key"], ["at"], ["note"])) == [("k", None, "low")]


def test_join_lookup_matches_int_and_bigint_keys(spark):
    int_df = spark.sql("SELECT 1 AS key")
    bigint_df = spark.sql("SELECT explode(array(1L, 5000000000L)) AS key, 'x' AS found")
    assert rows(join_lookup(int_df, bigint_df, ["key"])) == [(1, "x")]


@pytest.mark.parametrize(("most_rows", "broadcast"), [(10, True), (9, False)])
def test_join_summary_broadcasts_only_within_row_limit(
    spark, configure, monkeypatch, most_rows, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("snapledger.session.SMALL_BYTES", 0)
    monkeypatch.setattr("snapledger.operators.skew.BROADCAST_ROWS", most_rows)
    df = spark.range(100).selectExpr("id", "id % 10 AS key")
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"], spread_by=["id"])
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == broadcast
    assert rows(joined_df, "id", "count") == [(row_id, 10) for row_id in range(100)]


@pytest.mark.parametrize("join", [join_lookup, partial(join_summary, spread_by=["id"])])
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, configure, join):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 2000) AS key"
    )
    totals_df = join(skewed_df, skewed_df.groupBy("key").count(), ["key"]).selectExpr(
        "count(count)", "sum(id)"
    )
    assert "skew=true" in get_final_plan(totals_df)
    assert totals_df.first()[0] == 90_000


@pytest.mark.parametrize(
    ("sizes", "loads"),
    [
        ([0] * 16, [(1, 16)]),
        ([None] * 32, [(1, 16), (2, 16)]),
        ([0] * 47 + [100 * 10**9], [(1, 47), (3, 1)]),
        ([], []),
    ],
)
def test_shards_are_assigned_by_cumulative_cost(spark, many_slices, sizes, loads):
    objects_df = create_small_df(spark, list(enumerate(sizes)), "id int, bytes bigint")
    sharded_df = balanced_shards(
        objects_df,
        "bytes",
        ["id"],
        CostModel(per_gigabyte=8, rows_per_shard=16, max_shards=4),
    )
    assert rows(shard_load(sharded_df), "shard", "object_count") == loads


def test_shard_costs_do_not_overflow(spark):
    objects_df = create_small_df(
        spark,
        [(object_id, 2**63 - 1) for object_id in range(4)],
        "id int, bytes bigint",
    )
    sharded_df = balanced_shards(
        objects_df,
        "bytes",
        ["id"],
        CostModel(per_gigabyte=8, rows_per_shard=1, max_shards=4),
    )
    assert rows(sharded_df, "id", "shard") == [(0, 1), (1, 2), (2, 3), (3, 4)]
