"""Tests for discovering and syncing tables with different schemas through the Python API and the CLI."""

from datetime import datetime

import pytest

from snapledger import SourceTable, Store, TableSource, Target, sync_database
from snapledger.cli import main
from snapledger.errors import ObjectNotFound
from snapledger.operators.feeds import catalog_change_feed
from snapledger.schemas import NOTIFICATIONS_SCHEMA
from tests.builders import january_timestamp, local_path, manifest, create_dataframe
from tests.compare import rows


def test_from_folder_discovers_schemas_and_file_formats(spark, workspace, store):
    source_dir = workspace.path("source")
    spark.range(3).write.parquet(f"{source_dir}/orders.parquet")
    spark.range(0).write.parquet(f"{source_dir}/nothing.parquet")
    spark.range(4).selectExpr("id", "id % 2 AS half").write.partitionBy("half").orc(
        f"{source_dir}/CRM/people.orc"
    )
    spark.range(2).write.csv(f"{source_dir}/CRM/v1.2.csv", header=True)
    spark.range(1).write.json(f"{source_dir}/INFORMATION_SCHEMA/tables.json")
    source = TableSource.from_folder(spark, source_dir)

    inventory_df = source.catalog_inventory("SOURCE")
    expected = [
        ("CRM", "people", 4),
        ("CRM", "v1.2", 2),
        ("MAIN", "nothing", 0),
        ("MAIN", "orders", 3),
    ]
    assert (
        rows(
            inventory_df.filter("bytes > 0 AND last_altered IS NOT NULL"),
            "table_schema",
            "table_name",
            "row_count",
        )
        == expected
    )
    bytes_on_disk = sum(
        file.stat().st_size
        for file in local_path(source_dir).glob("orders.parquet/part-*")
    )
    assert inventory_df.filter("table_name = 'orders'").first().bytes == bytes_on_disk

    sync_database(source, store)
    assert (
        rows(store.as_of().summary(), "table_schema", "table_name", "row_count")
        == expected
    )


def test_from_folder_raises_on_missing_folder_or_table(spark, workspace, sample_dir):
    with pytest.raises(ObjectNotFound):
        TableSource.from_folder(spark, workspace.path("nowhere"))
    with pytest.raises(ObjectNotFound):
        TableSource.from_folder(spark, sample_dir, only=["no_such_table"])


def test_catalog_views_are_materialized_and_recopied_when_base_tables_change(
    spark, store
):
    spark.sql("CREATE DATABASE shop")
    spark.sql("CREATE TABLE shop.stock (code char(3), amount int) USING parquet")
    spark.sql("INSERT INTO shop.stock VALUES ('a', 1)")
    spark.sql("CREATE VIEW shop.total AS SELECT sum(amount) AS amount FROM shop.stock")
    sync_database(TableSource.from_catalog(spark, ["shop"]), store)
    assert sync_database(TableSource.from_catalog(spark, ["shop"]), store) is None
    spark.sql("INSERT INTO shop.stock VALUES ('b', 2)")
    run_id = sync_database(TableSource.from_catalog(spark, ["shop"]), store)

    assert rows(store.manifest(run_id), "table_name", "source_row_count") == [
        ("stock", 2),
        ("total", None),
    ]
    first_entry, second_entry = (
        store.log.read().filter("table_name = 'total'").orderBy("run_id").collect()
    )
    assert (first_entry.source_bytes, second_entry.source_bytes) == (
        None,
        first_entry.target_bytes,
    )
    assert [
        rows(store.as_of(selector).table("shop", "total")) for selector in (-1, 0)
    ] == [[(1,)], [(3,)]]


def test_reused_source_picks_up_new_files_on_each_sync(spark, workspace, store):
    spark.range(2).write.parquet(workspace.path("source/a.parquet"))
    source = TableSource.from_folder(spark, workspace.path("source"))
    sync_database(source, store)
    spark.range(2, 3).write.mode("append").parquet(workspace.path("source/a.parquet"))
    sync_database(source, store)
    assert rows(store.as_of().table("MAIN", "a")) == [(0,), (1,), (2,)]


def test_snapshots_preserve_original_columns_after_schema_evolution(spark, store):
    for select in (
        "1 AS id",
        "1L AS id",
        "1L AS id, string(NULL) AS note",
        "1L AS id, '' AS note WHERE false",
    ):
        sync_database(
            TableSource(spark, {("S", "A"): spark.sql(f"SELECT {select}")}), store
        )
    assert rows(
        store.database(store.log.read()).columns().drop("table_schema", "table_name")
    ) == [
        (1, 1, "id", "int", 1),
        (2, 1, "id", "bigint", 1),
        (3, 1, "id", "bigint", 1),
        (3, 2, "note", "string", 0),
        (4, 1, "id", "bigint", 0),
        (4, 2, "note", "string", 0),
    ]


def test_sync_preserves_arbitrary_column_names_and_types(spark, store):
    source_df = spark.sql(
        """SELECT 1 AS location, 2 AS row, 3 AS table_name, 4 AS stored_in, 5 AS _metadata, 6 AS `a.b c`, 7 AS row_hash,
                  parse_json('[1]') AS json, INTERVAL 1 DAY AS wait, X'00' AS raw,
                  map(1, array(struct(1 AS x))) AS deep"""
    )
    source = TableSource(spark, {("S", "A"): source_df, ("S", "B"): source_df})
    sync_database(source, store)
    assert sync_database(source, store) is None
    snapshot_df = store.as_of().table("S", "B")
    assert snapshot_df.dtypes == source_df.dtypes
    assert rows(snapshot_df, "to_json(struct(*))") == rows(
        source_df, "to_json(struct(*))"
    )


def test_tables_are_fingerprinted_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr("snapledger.sources.tables.UNION_WIDTH", 2)
    source = TableSource(
        spark, {("S", f"T{size}"): spark.range(size) for size in range(7)}
    ).unchecked(("S", "T3"))
    assert rows(source.fingerprint_tables(), "row_count", "fingerprint IS NULL") == [
        (size, size == 3) for size in range(7)
    ]


def test_feed_sync_does_not_open_or_list_unrequested_tables(spark, workspace, store):
    source = TableSource(
        spark, {("S", "A"): spark.range(2), ("S", "E"): spark.range(9).filter("false")}
    )
    unreadable_table = SourceTable(
        lambda: pytest.fail("opened"), path=workspace.path("nowhere")
    )
    requests_df = catalog_change_feed(source.inventory(), january_timestamp(1))
    run_id = sync_database(
        source.with_tables({("S", "B"): unreadable_table}), store, requests_df
    )
    assert manifest(store, run_id) == ["CREATE A1", "CREATE E1"]
    assert rows(store.manifest(run_id), "source_row_count", "target_row_count") == [
        (0, 0),
        (2, 2),
    ]


def test_cli_syncs_catalog_with_timestamp_and_notification_feeds(
    spark, workspace, capsys
):
    spark.sql("CREATE DATABASE depot")
    for name in "ab":
        spark.range(1).write.saveAsTable(f"depot.{name}")
    sync_args = ["sync", "depot", workspace.path("store"), "--catalog", "--keep", "1"]
    assert (
        main([*sync_args, "--by-timestamps"])
        == main([*sync_args, "--by-timestamps"])
        == 0
    )
    assert capsys.readouterr().out == ""

    notifications = [
        {"db_name": "LOCAL", "view_name": "b", "ingestion_ts": datetime(2999, 1, 1)}
    ]
    create_dataframe(spark, NOTIFICATIONS_SCHEMA, notifications).write.parquet(
        workspace.path("sent")
    )
    assert (
        main([*sync_args, "--notifications", workspace.path("sent"), "depot", "UTC"])
        == 0
    )
    store = Store(spark, workspace.path("store"))
    first_manifest, second_manifest = (
        manifest(store, run_id) for run_id in store.run_ids()
    )
    assert (first_manifest, second_manifest) == (
        ["CREATE a1", "CREATE b1"],
        ["REFERENCE a1", "CREATE b2"],
    )
    assert capsys.readouterr().out.endswith("stored_as=b_000001\n")


def test_cli_runs_pipeline_end_to_end(spark, workspace, capsys):
    source_dir, store_dir, replica_dir, target_dir = map(
        workspace.path, ("source", "store", "replica", "target")
    )
    for start in (0, 1):
        spark.range(start, start + 1).write.mode("append").parquet(
            f"{source_dir}/a.parquet"
        )
        assert main(["sync", source_dir, store_dir, "--db-name", "SHOP"]) == 0
    assert main(["replicate", store_dir, replica_dir]) == 0
    assert main(["refresh", replica_dir, target_dir, "--run", "-1"]) == 0
    assert rows(Target(spark, target_dir).published().table("MAIN", "a")) == [(0,)]
    assert main(["verify", store_dir]) == 0

    capsys.readouterr()
    assert main(["compact", store_dir, "--keep", "1"]) == 0
    expired_path = capsys.readouterr().out.split()[0]
    assert (
        expired_path.endswith("stored_as=a_000001")
        and local_path(expired_path).exists()
    )
    assert main(["refresh", store_dir, target_dir, "--run", "-1"]) == 1

    workspace.remove(Store(spark, store_dir).snapshots.files.root)
    assert main(["verify", store_dir]) == 1
    assert capsys.readouterr().out == "missing: MAIN.a\n"
