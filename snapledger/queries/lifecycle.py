"""Store lifecycle jobs: publishing, rollback, replication, compaction and time travel.

Each job first syncs the daily exports into its own store. Row counts and sums are computed from the snapshots,
using the published names where available, and are never taken from the log.
"""

from contextlib import suppress
from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.errors import RunNotFound, UnknownMethod
from snapledger.functions.sql import aliased_exprs
from snapledger.operators.calls import IS_LIFECYCLE_STATUS
from snapledger.operators.history import IS_CREATED, IS_DROPPED
from snapledger.plans.compact import compact_store as compact
from snapledger.plans.daily import backfill, daily_cycle
from snapledger.plans.methods import run_method
from snapledger.plans.refresh import publish_run
from snapledger.plans.replicate import replicate_store
from snapledger.plans.verify import get_snapshot_inventory, rescan
from snapledger.queries.defaults import EXPORT_TIME, NIGHTLY_TIME, PROVIDER
from snapledger.queries.terms_sql import (
    OBJECT_DAY_WINDOW,
    CONTENT_CTES,
    DAILY_SYNC_CTES,
    STORE_CTES,
)
from snapledger.schemas import NAME_KEY
from snapledger.session import freeze, create_small_df, union_all
from snapledger.settings import DEFAULT_SETTINGS, Settings
from snapledger.sources.packed import DailyExports
from snapledger.storage.database import Database
from snapledger.storage.files import Workspace
from snapledger.storage.store import Store
from snapledger.storage.target import Target

NO_COMPACTION_SETTINGS = Settings(keep_runs=None)
NIGHTLY_SETTINGS = Settings(keep_runs=2, time_zone=PROVIDER.time_zone)


def create_synced_store(
    workspace: Workspace, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Store:
    """Create a store in ``workspace`` and backfill it from all daily exports."""
    store = Store.inside(workspace)
    backfill(DailyExports.read(workspace.spark, data_dir), store, EXPORT_TIME, settings)
    return store


def compute_control_totals(database: Database) -> DataFrame:
    """Return the database listing with each object's ``row_count`` and ``amount_sum``, as read by a consumer."""
    return database.summary(amount_sum=("sum(row.amount)", "decimal(28, 4)"))


def publish_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest run's snapshots to a separate target under the original object names."""
    workspace = Workspace(spark, "publish")
    store = create_synced_store(workspace, data_dir)
    target = Target.inside(workspace)
    if store.run_ids():
        publish_run(store, target)
    return compute_control_totals(target.published()).select(
        *NAME_KEY, "run_id", "namespace", "snapshot_name", "row_count", "amount_sum"
    )


PUBLISH_LATEST_RUN_SQL = f"""
WITH {DAILY_SYNC_CTES}
SELECT table_schema, table_name, run_id, namespace, printf('%s_%06d', table_name, version) AS snapshot_name,
    row_count, amount_sum
FROM manifests WHERE age = 0
"""


def publish_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest run to a target colocated with the store, then roll back to the previous run."""
    workspace = Workspace(spark, "rollback")
    store = create_synced_store(workspace, data_dir)
    target = Target.inside(workspace, "store")
    # An out-of-range selector is logged as a failure and leaves the published views unchanged.
    with suppress(RunNotFound):
        publish_run(store, target)
    before_df = target.published().listing.selectExpr(
        *NAME_KEY, "version AS version_before"
    )
    with suppress(RunNotFound):
        publish_run(store, target, selector=-1)
    return before_df.join(
        compute_control_totals(target.published()), list(NAME_KEY), "left"
    ).selectExpr(
        *NAME_KEY,
        "version_before",
        "version IS NOT NULL AS visible",
        "version AS version_after",
        "row_count",
        "amount_sum",
    )


PUBLISH_ROLLBACK_SQL = f"""
WITH {DAILY_SYNC_CTES},
afterwards AS (FROM manifests WHERE age <= 1 QUALIFY age = max(age) OVER (PARTITION BY table_schema))
SELECT table_schema, table_name, b.version AS version_before, a.version IS NOT NULL AS visible,
    a.version AS version_after, a.row_count, a.amount_sum
FROM manifests b LEFT JOIN afterwards a USING (table_schema, table_name) WHERE b.age = 0
"""


def publish_replica_by_run_id(
    spark: SparkSession, data_dir: str, unknown_run_id: int = 1
) -> DataFrame:
    """Publish the oldest run by ID from a replica on the receiving side. Publishing an unknown ID has no effect."""
    store = create_synced_store(
        Workspace(spark, "sending-side"), data_dir, NO_COMPACTION_SETTINGS
    )
    receiver = Workspace(spark, "receiving-side")
    replicate_store(store, Store.inside(receiver, "replica"))

    replica = Store(spark, receiver.path("replica"), read_only=True)
    target = Target.inside(receiver)
    for run_id in replica.run_ids()[:1]:
        publish_run(replica, target, run_id)
    with suppress(RunNotFound):
        publish_run(replica, target, unknown_run_id)
    log_counts_df = (
        target.object_log().groupBy(*NAME_KEY).agg(*aliased_exprs(log_rows="count(*)"))
    )
    published_df = compute_control_totals(target.published()).select(
        *NAME_KEY, "run_id", "row_count", "amount_sum"
    )
    return published_df.join(log_counts_df, list(NAME_KEY))


PUBLISH_REPLICA_BY_RUN_ID_SQL = f"""
WITH {DAILY_SYNC_CTES}
SELECT table_schema, table_name, run_id, row_count, amount_sum,
    count(*) OVER (PARTITION BY table_schema, table_name) AS log_rows
FROM manifests QUALIFY is_oldest
"""


def replicate_store_daily(
    spark: SparkSession, data_dir: str, keep: int = 2
) -> DataFrame:
    """Replicate incrementally after each sync, then validate the replica's snapshots against its log."""
    exports = DailyExports.read(spark, data_dir)
    workspace = Workspace(spark, "replication")
    store = Store.inside(workspace)
    replica = Store.inside(workspace, "replica")
    for day in exports.days:
        backfill(exports, store, EXPORT_TIME, Settings(keep_runs=keep), [day])
        replicate_store(store, replica)
    return rescan(replica, replica.log.read().filter(IS_CREATED)).selectExpr(
        *NAME_KEY,
        "curr_table_version AS version",
        "run_id AS shipped_with_run_id",
        "found_rows AS replica_rows",
        "found_fingerprint = source_fingerprint AS matches_source",
    )


REPLICATE_STORE_DAILY_SQL = f"""
WITH {DAILY_SYNC_CTES}
SELECT table_schema, table_name, version, min(run_id) AS shipped_with_run_id,
    if(min(age) < 2, min(row_count), NULL) AS replica_rows, if(min(age) < 2, true, NULL) AS matches_source
FROM manifests GROUP BY 1, 2, 3
"""


def compact_store(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Compact a store twice to exercise idempotency, and return the status of every snapshot."""
    workspace = Workspace(spark, "compact")
    create_synced_store(workspace, data_dir, NO_COMPACTION_SETTINGS)
    store = Store.inside(workspace)
    compact(store, keep)
    compact(store, keep)
    return get_snapshot_statuses(store)


def get_snapshot_statuses(store: Store) -> DataFrame:
    """List every snapshot ever created, with its row count, DROP count and whether it and its namespace still exist."""
    drop_counts_df = (
        store.log.read()
        .groupBy("location")
        .agg(*aliased_exprs(drop_rows=f"count_if({IS_DROPPED})"))
    )
    return (
        rescan(store, get_snapshot_inventory(store), fingerprints=False)
        .join(drop_counts_df, "location")
        .selectExpr(
            *NAME_KEY,
            "curr_table_version AS version",
            "curr_schema_name AS namespace",
            "stored",
            "drop_rows",
            "found_rows AS row_count",
            "namespace_exists",
        )
    )


COMPACT_STORE_SQL = f"""
WITH {DAILY_SYNC_CTES},
fates AS (
    SELECT table_schema, table_name, version, namespace, row_count, min(age) < 2 AS stored FROM manifests GROUP BY ALL
)
SELECT table_schema, table_name, version, namespace, stored, (NOT stored)::bigint AS drop_rows,
    if(stored, row_count, NULL) AS row_count, bool_or(stored) OVER (PARTITION BY namespace) AS namespace_exists
FROM fates
"""


def compact_spares_published_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact to one run while the target is rolled back to the oldest run, and again after republishing the latest.

    The target is not passed to the compaction, which identifies published snapshots from the store's pins.
    """
    workspace = Workspace(spark, "pinned")
    run_ids = create_synced_store(workspace, data_dir, NO_COMPACTION_SETTINGS).run_ids()
    phase_dfs = []
    for phase, run_ids_to_publish in {
        "rolled_back": run_ids[-1:] + run_ids[:1],
        "released": run_ids[-1:],
    }.items():
        for run_id in run_ids_to_publish:
            publish_run(Store.inside(workspace), Target.inside(workspace), run_id)
        compact(Store.inside(workspace), keep=1)
        status_df = get_snapshot_statuses(Store.inside(workspace)).drop("row_count")
        summary_df = status_df.join(
            compute_control_totals(Target.inside(workspace).published()),
            [*NAME_KEY, "version"],
            "left",
        )
        metric_exprs = (
            "stored",
            "drop_rows",
            "location IS NOT NULL AS published",
            "row_count",
            "amount_sum",
        )
        phase_dfs.append(
            freeze(
                summary_df.selectExpr(
                    f"'{phase}' AS phase", *NAME_KEY, "version", *metric_exprs
                )
            )
        )
    return union_all(phase_dfs)


COMPACT_SPARES_PUBLISHED_RUN_SQL = f"""
WITH {DAILY_SYNC_CTES},
listings AS (
    SELECT table_schema, table_name, version, row_count, amount_sum, min(age) = 0 AS in_newest,
        bool_or(is_oldest) AS in_oldest
    FROM manifests GROUP BY ALL
),
phases AS (
    SELECT 'rolled_back' AS phase, *,
        if(bool_or(in_oldest) OVER (PARTITION BY table_schema), in_oldest, in_newest) AS published
    FROM listings
    UNION ALL SELECT 'released', *, in_newest FROM listings
)
SELECT phase, table_schema, table_name, version, in_newest OR published AS stored, (NOT stored)::bigint AS drop_rows,
    published, if(published, row_count, NULL) AS row_count, if(published, amount_sum, NULL) AS amount_sum
FROM phases
"""

_CYCLE_SCHEMA = """
    seen_on date, table_schema string, table_name string, run_id bigint, version int, row_count bigint,
    amount_sum decimal(28, 4), snapshots_stored bigint
"""


def daily_sync_publish_cycle(
    spark: SparkSession,
    data_dir: str,
    scheduled_time: time = NIGHTLY_TIME,
    settings: Settings = NIGHTLY_SETTINGS,
) -> DataFrame:
    """Run the scheduled sync, compaction and refresh cycle, and return the published state after each day."""
    exports = DailyExports.read(spark, data_dir)
    workspace = Workspace(spark, "daily-cycle")
    store = Store.inside(workspace)
    target = Target.inside(workspace)
    daily_dfs = [create_small_df(spark, [], _CYCLE_SCHEMA)]
    for day in exports.days:
        daily_cycle(exports.on(day), store, target, day, scheduled_time, settings)
        snapshot_counts_df = (
            get_snapshot_inventory(store)
            .groupBy(*NAME_KEY)
            .agg(*aliased_exprs(snapshots_stored="count_if(stored)"))
        )
        summary_df = (
            compute_control_totals(target.published())
            .join(snapshot_counts_df, list(NAME_KEY))
            .withColumn("seen_on", F.lit(day))
        )
        # Materialize now, because a later compaction deletes these snapshots.
        daily_dfs.append(freeze(summary_df.select(*daily_dfs[0].columns)))
    return union_all(daily_dfs)


DAILY_SYNC_PUBLISH_CYCLE_SQL = f"""
WITH {DAILY_SYNC_CTES},
days AS (
    SELECT today, min(age) AS age_today
    FROM (SELECT DISTINCT seen_on AS today FROM states) JOIN store_runs ON run_on <= today GROUP BY ALL
)
SELECT today AS seen_on, table_schema, table_name, epoch_ms(timezone('US/Eastern', run_on + INTERVAL 4 HOUR)) AS run_id,
    version, row_count, amount_sum,
    count(DISTINCT version) OVER (PARTITION BY today, table_schema, table_name) AS snapshots_stored
FROM days JOIN manifests ON age IN (age_today, age_today + 1) QUALIFY age = age_today
"""


def method_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a mix of successful and failing calls through ``run_method`` and return the store's call log."""
    exports = DailyExports.read(spark, data_dir)
    store = Store.inside(Workspace(spark, "methods"))
    first_export = exports.on(exports.first_day)
    last_export = exports.on(exports.last_day)
    for method, parameter, source in (
        ("REFRESH", 0, store),
        ("SYNC", DEFAULT_SETTINGS.parallelism, first_export),
        ("SYNC", DEFAULT_SETTINGS.parallelism, first_export),
        ("SYNC", DEFAULT_SETTINGS.parallelism, last_export),
        ("REFRESH", -1, store),
        ("REFRESH", 0, store),
        ("COMPACT", 1, None),
        ("REFRESH", -1, store),
        ("sync", DEFAULT_SETTINGS.parallelism, last_export),
    ):
        with suppress(RunNotFound, UnknownMethod):
            run_method(method, parameter, source, store)

    calls_df = (
        store.calls.read()
        .filter(IS_LIFECYCLE_STATUS)
        .selectExpr("*", "min(log_id) OVER (PARTITION BY db_name, session_id) AS began")
        .selectExpr(
            "*", "dense_rank() OVER (PARTITION BY db_name ORDER BY began) AS call_no"
        )
    )
    log_sizes_df = (
        store.log.read()
        .groupBy("db_name", "run_id")
        .count()
        .selectExpr(
            "run_id AS log_position",
            "sum(count) OVER (PARTITION BY db_name ORDER BY run_id) AS size",
        )
    )
    return calls_df.join(log_sizes_df, "log_position", "left").selectExpr(
        "call_no", "status", "method", "coalesce(size, 0) AS object_log_rows"
    )


METHOD_ENTRY_POINT_SQL = f"""
WITH {CONTENT_CTES},
copied AS (FROM states WHERE day_no = 1 OR is_last_day QUALIFY content IS DISTINCT FROM lag(content) OVER {OBJECT_DAY_WINDOW}),
{STORE_CTES},
sizes AS (
    SELECT count(*) FILTER (is_oldest) AS first_rows, count(*) FILTER (NOT is_oldest) AS second_rows,
        count(*) FILTER (version = 2) AS drop_rows
    FROM manifests
),
calls AS (
    SELECT *, (sum(added) OVER (ORDER BY call_no))::bigint AS size FROM sizes, LATERAL (VALUES
        (1, 'REFRESH', false, 0), (2, 'SYNC', true, first_rows), (3, 'SYNC', true, 0), (4, 'SYNC', true, second_rows),
        (5, 'REFRESH', second_rows > 0, 0), (6, 'REFRESH', first_rows > 0, 0), (7, 'COMPACT', true, drop_rows),
        (8, 'REFRESH', second_rows > 0 AND drop_rows = 0, 0), (9, 'sync', false, 0)
    ) AS script(call_no, method, works, added)
)
SELECT call_no, 'BEGIN' AS status, method, size - added AS object_log_rows FROM calls WHERE method <> 'sync'
UNION ALL SELECT call_no, if(works, 'END', 'FAILURE'), method, size FROM calls
"""


def read_as_of(spark: SparkSession, data_dir: str, selector: int = -1) -> DataFrame:
    """Read all rows of the database as of the selected run (time travel). Return no rows if the run does not exist."""
    store = create_synced_store(Workspace(spark, "time-travel"), data_dir)
    scan_dfs = [
        DailyExports.read(spark, data_dir)
        .on(None)
        .packed()
        .withColumn("version", F.lit(0))
    ]
    with suppress(RunNotFound):
        scan_dfs = list(store.as_of(selector).scans())
    scalar_cols = (
        "record_id",
        "entity_code",
        "note",
        "event_ts",
        "amount",
        "reading",
        "is_active",
    )
    return union_all(scan_dfs).selectExpr(
        *NAME_KEY,
        "version",
        *(f"row.{name}" for name in scalar_cols),
        "array_size(row.tags) AS tag_count",
        "array_size(map_keys(row.attrs)) AS attr_count",
        "row.origin.site AS origin_site",
    )


READ_AS_OF_SQL = f"""
WITH {DAILY_SYNC_CTES}
SELECT table_schema, table_name, version, record_id, entity_code, note, event_ts, amount, reading, is_active,
    len(tags)::int AS tag_count, cardinality(attrs)::int AS attr_count, origin.site AS origin_site
FROM manifests JOIN source_rows USING (table_schema, table_name, seen_on) WHERE age = 1
"""
