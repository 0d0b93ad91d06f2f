"""Test feeds that track view dependencies, and the scan cost of a feed sync after many runs."""

import duckdb
import pytest
from pyspark.sql import functions as F

from snapledger import (
    SourceTable,
    TableSource,
    by_dependencies,
    by_timestamps,
    sync_database,
)
from snapledger.plans.sync import CopyJob
from snapledger.settings import DEFAULT_SETTINGS, Settings
from snapledger.storage.call_log import Call
from snapledger.storage.store import MANIFEST_KIND
from snapledger.storage.tables import Batch
from tests.builders import january_timestamp, local_path, packed
from tests.compare import rows, sum_scan_metric
from tests.test_sync import feed


def get_copied_tables(store, run_id: int | None) -> list[str]:
    return [
        name
        for (name,) in rows(
            store.manifest(run_id).filter("action = 'CREATE'"), "table_name"
        )
    ]


def test_view_is_copied_when_any_dependency_changes(spark, store, monkeypatch):
    for statement in (
        "CREATE DATABASE front",
        "CREATE DATABASE back",
        "CREATE TABLE front.items USING parquet AS SELECT * FROM range(4)",
        "CREATE TABLE back.allowed USING parquet AS SELECT 1L AS id",
        "CREATE VIEW front.low AS SELECT * FROM front.items WHERE id < 3",
        """CREATE VIEW front.shown AS WITH wanted AS (SELECT * FROM back.allowed)
           SELECT * FROM front.low WHERE EXISTS (SELECT * FROM wanted WHERE wanted.id = low.id)""",
        "CREATE VIEW front.fixed AS SELECT 1 AS id UNION ALL VALUES (2)",
    ):
        spark.sql(statement)
    source = TableSource.from_catalog(spark, ["front"])
    monkeypatch.setattr(
        TableSource, "fingerprints", lambda *args: pytest.fail("scanned")
    )

    def execute_and_sync(*statements: str) -> list[str]:
        for statement in statements:
            spark.sql(statement)
        return get_copied_tables(store, sync_database(source, store, by_dependencies))

    assert execute_and_sync() == ["fixed", "items", "low", "shown"]
    assert execute_and_sync("INSERT OVERWRITE front.items SELECT * FROM range(4)") == [
        "items",
        "low",
        "shown",
    ]
    assert execute_and_sync(
        "ALTER VIEW front.low AS SELECT * FROM front.items WHERE id < 1"
    ) == ["low", "shown"]
    assert execute_and_sync(
        "ALTER VIEW front.low AS SELECT * FROM front.items WHERE id < 3"
    ) == ["low", "shown"]

    # Simulate an external writer adding a file without updating this session's catalog.
    table_dir = local_path(spark.table("back.allowed").inputFiles()[0]).parent
    spark.range(2, 3).write.parquet(str(table_dir), "append")
    assert (execute_and_sync(), execute_and_sync()) == (["shown"], [])
    assert rows(store.as_of().table("front", "shown")) == [(1,), (2,)]


def test_timestamp_sync_skips_view_when_only_base_table_changes(spark, store):
    spark.sql("CREATE DATABASE still")
    spark.range(1).write.saveAsTable("still.base")
    spark.sql("CREATE VIEW still.above AS SELECT * FROM still.base")
    source = TableSource.from_catalog(spark, ["still"])
    sync_database(source, store, by_timestamps)
    spark.sql("INSERT INTO still.base VALUES (1)")
    spark.range(1).write.saveAsTable("still.later")
    assert get_copied_tables(store, sync_database(source, store, by_timestamps)) == [
        "base",
        "later",
    ]


def test_object_with_unknown_dependencies_is_always_copied(spark, store):
    source = TableSource(spark, {("S", "V"): SourceTable.view(spark.range(1))})
    assert [
        get_copied_tables(store, sync_database(source, store, by_dependencies))
        for _ in range(2)
    ] == [["V"], ["V"]]


def test_watermark_and_served_ids_survive_run_expiration(spark, store):
    sync_database(
        packed(spark, {"S.A": [1]}, altered=january_timestamp(5)),
        store,
        feed(spark, ("A", 1, january_timestamp(6))),
        january_timestamp(6),
    )
    source = packed(spark, {"S.A": [2], "S.B": [3]}, altered=january_timestamp(2))
    sync_database(
        source,
        store,
        feed(spark, ("A", 2, january_timestamp(7))),
        january_timestamp(7),
        Settings(keep_runs=1),
    )
    assert (
        sync_database(
            source,
            store,
            feed(spark, ("A", 1, january_timestamp(8)), ("B", 3, january_timestamp(4))),
            january_timestamp(8),
        )
        is None
    )


def test_feed_sync_scan_cost_does_not_grow_with_run_count(spark, store):
    source = packed(spark, {"S.A": [1], "S.B": [2]})
    sync_database(source, store, now=january_timestamp(1))
    # Append a run of 500 more objects whose hashed request IDs span the full value range, then duplicate that run.
    column_overrides = {
        "table_name": F.concat(F.lit("T"), "n"),
        "request_id": F.xxhash64("n"),
    }
    manifest_df = (
        store.log.read()
        .limit(1)
        .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(500))))
        .withColumns(column_overrides)
    )
    template_batch = store.log.append(
        manifest_df.drop("n"), store.log_position() + 1, MANIFEST_KIND
    )
    scan_metrics = {}
    for run_count in (2, 200):
        while store.log.length() < run_count:
            last_batch = store.log.last()
            batch = Batch(last_batch.number + 1, MANIFEST_KIND, last_batch.token)
            local_path(store.log.folder(batch)).symlink_to(
                local_path(store.log.folder(template_batch))
            )
            store.log.commit(batch, last_batch)
        job = CopyJob(
            source, store, store.state(), Call("SYNC", None), DEFAULT_SETTINGS
        )
        tasks_df = job.requested(
            feed(
                spark, ("A", 11, january_timestamp(9)), ("B", -12, january_timestamp(9))
            )
        )
        assert rows(tasks_df, "request_id") == [(-12,), (11,)]
        scan_metrics[run_count] = sum_scan_metric(
            tasks_df, "numFiles"
        ), sum_scan_metric(tasks_df, "numOutputRows")
    assert (
        scan_metrics[200] == scan_metrics[2]
        and scan_metrics[2][0] > 0
        and scan_metrics[2][1] <= 500
    )


def test_manifests_have_bloom_filter_on_request_id(spark, store):
    sync_database(packed(spark, {"S.A": [1]}), store, now=january_timestamp(1))
    manifest_df = store.log.read().withColumn(
        "request_id", F.explode(F.sequence(F.lit(0), F.lit(2000), F.lit(2)))
    )
    batch = store.log.append(
        manifest_df.withColumn("request_id", F.col("request_id").cast("long")),
        store.log_position() + 1,
    )
    probe_sql = "SELECT bool_and(bloom_filter_excludes) FROM parquet_bloom_probe('{}/*.parquet', 'request_id', {}::bigint)"
    batch_dir = local_path(store.log.folder(batch))
    excluded = [
        duckdb.sql(probe_sql.format(batch_dir, request_id)).fetchall()
        for request_id in (998, 999)
    ]
    assert excluded == [[(False,)], [(True,)]]


def test_requests_are_deduplicated_against_summaries_and_manifests(
    spark, store, monkeypatch
):
    monkeypatch.setattr("snapledger.storage.served.RUNS_PER_SUMMARY", 2)
    source = packed(spark, {"S.A": [1]}, altered=january_timestamp(1))
    for day in (2, 3, 4, 5):
        assert sync_database(
            source,
            store,
            feed(spark, ("A", day, january_timestamp(day))),
            january_timestamp(day),
        )
    runs = store.state().runs
    for run_count in range(5):
        assert rows(store.served.among(range(9), runs[:run_count])) == [
            (day,) for day in range(2, 2 + run_count)
        ]
    assert len(store.served.among([2], runs[:3]).inputFiles()) == 2
    replays = [("A", request_id, january_timestamp(8)) for request_id in (2, 3, 4, 5)]
    assert (
        sync_database(source, store, feed(spark, *replays), january_timestamp(8))
        is None
    )
    assert sync_database(
        source,
        store,
        feed(spark, *replays, ("A", 6, january_timestamp(9))),
        january_timestamp(9),
    )
