"""Tests that same-schema tables are scanned in a constant number of jobs and match per-table scan results."""

from collections.abc import Callable
from uuid import uuid4

import pytest

from snapledger import TableSource, by_timestamps, sync_database
from snapledger.operators.fingerprints import table_fingerprint
from snapledger.sources.shapes import read_footer_row_counts
from tests.builders import write_files
from tests.compare import get_physical_plan, rows


def count_spark_jobs(spark, action: Callable[[], object]) -> tuple[int, object]:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group)), result


@pytest.fixture
def varied(tmp_path, monkeypatch) -> str:
    """Write three groups of same-schema tables, plus tables that cannot share a scan."""
    monkeypatch.setattr("snapledger.sources.shapes.UNION_WIDTH", 1)
    files = {
        "a.parquet": {"id": [1], "uri": ["x"]},
        "b 50% [ü]+/part-0.parquet": {"id": [2], "uri": ["y"]},
        "b 50% [ü]+/part-1.parquet": {"id": [3, 3], "uri": [None, "z"]},
        "S/c.parquet": {"id": [1], "uri": ["x"]},
        "S/d.parquet": {"id": [4], "uri": ["x"]},
        "p/k=01/part-0.parquet": {"id": [5]},
        "q/k=02/part-0.parquet": {"id": [6]},
        "q/k=x/part-0.parquet": {"id": [7]},
        "retyped.parquet": {"id": [1.0], "uri": ["x"]},
        "ragged/part-0.parquet": {"id": [8], "uri": ["x"]},
        "ragged/part-1.parquet": {"id": [9], "uri": ["x"], "extra": [1]},
        "clash.parquet": {"table_name": ["mine"]},
        "clash too.parquet": {"table_name": ["yours"]},
        "text.csv": "id,uri\n1,x\n",
    }
    return write_files(tmp_path, files)


def test_job_count_is_constant_for_same_schema_tables(spark, tmp_path):
    job_counts = {}
    for num_tables in (50, 2000):
        files = {
            f"t{n}.parquet": {"id": list(range(n % 7 + 1))} for n in range(num_tables)
        }
        source = TableSource.from_folder(
            spark, write_files(tmp_path / str(num_tables), files)
        )
        job_counts[num_tables], actual = count_spark_jobs(
            spark, lambda: rows(source.fingerprint_tables())
        )
    expected = [
        tuple(table_fingerprint(spark.range(size + 1)).first()) for size in range(7)
    ]
    assert actual == sorted(("MAIN", f"t{n}", *expected[n % 7]) for n in range(2000))
    assert job_counts[2000] == job_counts[50] < 20


def test_shared_scan_and_copy_do_not_mix_rows_between_tables(spark, store, varied):
    source = TableSource.from_folder(spark, varied)
    assert sorted(name for _, name in source._shapes) == [
        "a",
        "b 50% [ü]+",
        "c",
        "d",
        "p",
        "q",
    ]
    sync_database(source, store)
    ungrouped_source = TableSource(
        spark, {name: table.rows for name, table in source.tables.items()}
    )
    verified_log_df = store.log.read().filter("source_fingerprint = target_fingerprint")
    columns = ("table_schema", "table_name", "source_row_count", "source_fingerprint")
    assert rows(verified_log_df, *columns) == rows(
        ungrouped_source.fingerprint_tables()
    )
    assert rows(
        verified_log_df.filter("size(partition_columns) > 0"), "table_name"
    ) == [("p",), ("q",)]
    assert rows(store.as_of().table("MAIN", "q")) == [(6, "02"), (7, "x")]


def test_row_counts_match_across_shared_scans_footers_and_copies(spark, store, varied):
    source = TableSource.from_folder(spark, varied)
    expected = sorted(
        (name, table.rows.count()) for (_, name), table in source.tables.items()
    )
    assert (
        rows(source.catalog_inventory("SOURCE"), "table_name", "row_count") == expected
    )
    sync_database(source, store, by_timestamps)
    assert rows(store.log.read(), "table_name", "source_row_count") == expected


def test_parquet_row_counts_use_aggregate_pushdown(spark, varied):
    counts_df = read_footer_row_counts(
        spark, [TableSource.from_folder(spark, varied).tables["MAIN", "q"].origin]
    )
    assert "PushedAggregation: [COUNT(*)]" in get_physical_plan(counts_df)
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
