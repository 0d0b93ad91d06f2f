"""Tests that query plans over bulk data push down filters, prune columns and avoid unnecessary shuffles."""

import re

import pytest

from snapledger import DailyExports
from snapledger.queries import feeds, history
from tests.compare import get_final_plan, get_physical_plan


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def test_nested_row_hashing_uses_codegen_and_partial_aggregation(spark, sample_dir):
    exports = DailyExports.read(spark, sample_dir)
    plan_lines = get_final_plan(
        exports.on(exports.first_day).fingerprints()
    ).splitlines()
    hash_index = next(
        index
        for index, line in enumerate(plan_lines)
        if "xxhash64(isnull(record_id" in line
    )
    assert re.search(r"\*\(\d+\) Project", plan_lines[hash_index])
    assert "partial_sum" in plan_lines[hash_index - 1]
    assert "FileScan" in next(
        line
        for line in plan_lines[hash_index:]
        if "FileScan" in line or "Exchange" in line
    )


def test_row_counts_pushes_down_name_filter_and_prunes_columns(spark, sample_dir):
    exports = DailyExports.read(spark, sample_dir)
    plan = get_physical_plan(
        exports.on(exports.first_day).row_counts([("S", "A"), ("S", "B")])
    )
    assert "In(table_name, [A,B])" in plan
    assert (
        "ReadSchema: struct<table_schema:string,table_name:string,seen_on:date>" in plan
    )


def test_large_name_filter_is_pushed_down(spark, sample_dir):
    exports = DailyExports.read(spark, sample_dir)
    names = ["it's ${x}\\", *map(str, range(1500))]
    plan = get_physical_plan(
        exports.on(exports.first_day).row_counts([("S", name) for name in names])
    )
    assert sorted(
        re.search(r"In\(table_name, \[(.*?)\]", plan)[1].split(",")
    ) == sorted(names)


def test_feed_cutoff_is_pushed_down(spark, sample_dir):
    assert "GreaterThanOrEqual(ingestion_ts" in get_physical_plan(
        feeds.latest_notifications(spark, sample_dir)
    )


def test_latest_snapshots_uses_single_shuffle_with_partial_aggregation(
    spark, sample_dir
):
    plan = get_physical_plan(history.latest_snapshots(spark, sample_dir))
    assert (
        plan.count("Exchange"),
        "partial_max" in plan,
        "source_fingerprint" in plan,
    ) == (1, True, False)
