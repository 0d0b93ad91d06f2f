"""Test that snapshots preserve source partitioning when copied, replicated and published."""

from datetime import date

import pytest

from snapledger import (
    SourceTable,
    Store,
    TableSource,
    Target,
    compact_store,
    publish_run,
    record_copies,
    replicate_store,
    snapshot_copy,
    sync_database,
    verify_store,
)
from snapledger.plans.verify import get_snapshot_inventory
from tests.builders import write_files
from tests.compare import rows, sum_scan_metric


def test_published_tables_support_partition_pruning(spark, workspace, store, tmp_path):
    partitions = [(zip_code, day) for zip_code in ("007", "7") for day in (1, 2)]
    files = {
        f"t/zip={zip_code}/_day=2024-01-0{day}/part-0.parquet": {"id": [day]}
        for zip_code, day in partitions
    }
    source = TableSource.from_folder(spark, write_files(tmp_path, files))
    target = Target(spark, workspace.path("target"), catalog_prefix="parted_")
    sync_database(source, store)
    publish_run(store, target)
    consistent_df = store.log.read().filter("source_fingerprint = target_fingerprint")
    assert rows(consistent_df, "partition_columns") == [(["zip", "_day"],)]
    for published_df in (
        target.published().table("MAIN", "t"),
        spark.table("parted_main.t"),
    ):
        filtered_df = published_df.filter("zip = '007' AND _day > DATE '2024-01-01'")
        assert (rows(filtered_df), sum_scan_metric(filtered_df, "numFiles")) == (
            [(2, "007", date(2024, 1, 2))],
            1,
        )

    (tmp_path / "t/zip=007").rename(tmp_path / "t/zip=07")
    assert sync_database(source, store)
    publish_run(store, target)
    assert rows(store.as_of(-1).table("MAIN", "t"), "min(zip)") == [("007",)]
    compact_store(store, keep=1)
    assert rows(spark.table("parted_main.t"), "min(zip)") == [("07",)]
    assert len(spark.catalog.listTables("parted_ledger_snapshots")) == 1


def test_sync_and_replication_preserve_special_values_empty_tables_and_column_order(
    spark, workspace, store
):
    keys_expr = "explode(array('a/b=c%20', ' ü+', '1.10', NULL))"
    source_df = spark.sql(
        f"SELECT {keys_expr} AS `the key`, true AS flag, 0.1D AS rate, 1 AS value"
    )
    partition_columns = ["the key", "rate", "flag"]
    replica = Store.inside(workspace, "replica")
    tables = {
        ("S", name): SourceTable.of(source_df.limit(row_limit), partition_columns)
        for name, row_limit in (("FULL", 9), ("EMPTY", 0))
    }
    sync_database(TableSource(spark, tables), store)
    replicate_store(store, replica)
    for current_store in (store, replica):
        snapshot_df = current_store.as_of().table("S", "FULL")
        assert (
            snapshot_df.dtypes,
            rows(snapshot_df),
            len(snapshot_df.inputFiles()),
        ) == (source_df.dtypes, rows(source_df), 4)
        assert rows(verify_store(current_store), "found_rows", "status") == [
            (0, "ok"),
            (4, "ok"),
        ]
        assert (
            rows(get_snapshot_inventory(current_store), "partition_columns", "stored")
            == [(["the key", "flag"], True)] * 2
        )


def test_partition_value_that_would_become_null_is_rejected(spark, store):
    def create_partitioned_table(partition_value: str) -> SourceTable:
        return SourceTable.of(
            spark.sql(f"SELECT 1 AS id, '{partition_value}' AS key"), ["key"]
        )

    with pytest.raises(Exception, match="would turn into null"):
        snapshot_copy(create_partitioned_table(""), store, ("S", "A"), 1)
    record_copies(
        store, snapshot_copy(create_partitioned_table("x"), store, ("S", "A"), 1)
    )
    assert "/key=x/" in store.as_of().table("S", "A").inputFiles()[0]


def test_sync_preserves_catalog_table_partitioning(spark, store):
    spark.sql("CREATE DATABASE sliced")
    spark.range(4).selectExpr("id", "id % 2 AS half").write.saveAsTable(
        "sliced.t", partitionBy="half"
    )
    sync_database(TableSource.from_catalog(spark, ["sliced"]), store)
    assert rows(
        store.log.read(), "partition_columns", "target_row_count", "source_bytes > 0"
    ) == [(["half"], 4, True)]
