"""SYNC: copy changed objects to new snapshots, then commit a manifest for the whole database."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from snapledger.errors import SnapshotAlreadyExists
from snapledger.functions.times import instant
from snapledger.operators.changes import (
    build_run_manifest,
    filter_changed_objects,
    build_create_records,
    full_scan_requests,
    match_inventory,
    assign_next_versions,
)
from snapledger.operators.feeds import as_requests, unserved_requests
from snapledger.plans.compact import drop_expired, purge_dropped
from snapledger.plans.feeds import Feed
from snapledger.schemas import NAME_KEY, VIEW
from snapledger.session import freeze, pages, union_in_stages
from snapledger.settings import DEFAULT_SETTINGS, Settings
from snapledger.sources.base import ObjectName, Source
from snapledger.sources.tables import SourceTable, TableSource
from snapledger.storage.call_log import Call
from snapledger.storage.snapshots import with_location
from snapledger.storage.store import MANIFEST_KIND, LogState, Store
from snapledger.storage.target import Target

# Given a log row, the latest source commit timestamp ever logged for its object.
_LATEST_COMMIT_EXPR = "greatest(newest_commit_ts, source_commit_ts)"


def sync_database(
    source: Source,
    store: Store,
    feed: Feed | None = None,
    now: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    spare: Sequence[Target] = (),
) -> int | None:
    """Sync ``store`` with ``source``, then compact it to retain ``settings.keep_runs`` runs.

    Without a ``feed``, every object is fingerprinted and copied if it differs from its latest snapshot. With
    a feed, only the objects with pending requests are copied, and fingerprinting is skipped.

    The manifest is committed atomically after all copies finish. A call that fails before the commit leaves
    no changes visible to readers and is safe to retry.

    Args:
        feed: A DataFrame of requests with ``table_schema``, ``table_name``, ``bytes``, ``request_id`` and
            ``request_ts``, or a function from :mod:`snapledger.plans.feeds` that builds the requests during the
            call. If there is a ``db_name`` column, requests are filtered to the store's database.
        now: The call timestamp. Defaults to the current time.
        spare: Targets whose snapshots compaction must retain even though they have no pins in the store.

    Returns:
        The new run ID, or ``None`` if there was nothing to copy.
    """
    with store.call("SYNC", now) as call:
        job = CopyJob(source.reopened(), store, store.state(), call, settings)
        call.note("MODE: FULL SCAN" if feed is None else "MODE: CHANGE FEED")
        run_id = job.record(
            job.copy(job.changed() if feed is None else job.requested(feed))
        )
        if settings.keep_runs is not None:
            drop_expired(store, settings.keep_runs, call, spare)
            purge_dropped(store, call, spare)
        return run_id


def snapshot_copy(
    table: DataFrame | SourceTable,
    store: Store,
    name: ObjectName,
    version: int,
    now: datetime | None = None,
) -> DataFrame:
    """Copy one table to the given snapshot version and return the CREATE row for :func:`record_copies`.

    The partitioning of a :class:`SourceTable` is preserved. Until the copy is committed, another attempt can
    overwrite it. Raises :class:`SnapshotAlreadyExists` if this version or a later one is already committed.
    """
    store.claim()
    job = CopyJob(
        TableSource(store.spark, {name: table}),
        store,
        store.state(),
        Call("COPY", now),
        DEFAULT_SETTINGS,
    )
    tasks = job.unscanned(
        as_requests(store.labelled(job.source.inventory()), job.call.now)
    )
    if version < tasks.first().next_table_version:
        raise SnapshotAlreadyExists(
            f"{'.'.join(name)} already has version {version} or a later one"
        )
    return freeze(job.copy(tasks.withColumn("next_table_version", F.lit(version))))


def record_copies(
    store: Store, create_records: DataFrame, now: datetime | None = None
) -> int:
    """Commit copies made by :func:`snapshot_copy` as a new run and return the run ID."""
    with store.call("SYNC", now) as call:
        state = store.state()
        logged_versions = state.newest_manifest.selectExpr(
            *NAME_KEY, "curr_table_version AS logged_version"
        )
        if (
            stale := create_records.join(logged_versions, list(NAME_KEY))
            .filter("curr_table_version <= logged_version")
            .first()
        ):
            raise SnapshotAlreadyExists(
                f"{stale.table_schema}.{stale.table_name} already has version {stale.logged_version}"
            )
        store.snapshots.require(create_records)
        return _record_run(state, create_records, call.now)


@dataclass
class CopyJob:
    """Plans, runs and commits the copy tasks of one call. Planning restricts ``source`` to the tasks' objects."""

    source: Source
    store: Store
    state: LogState
    call: Call
    settings: Settings

    def changed(self) -> DataFrame:
        """Return copy tasks for objects whose fingerprint differs from that of their latest snapshot."""
        for path in self.source.passed_over():
            self.call.detail(f"PASSED OVER: {path}")
        return filter_changed_objects(self._scanned(self.source.fingerprints()))

    def requested(self, feed: Feed) -> DataFrame:
        """Return copy tasks for a feed's pending requests. The feed is often a live view, so it is read exactly once.

        The latest manifest holds the high-water mark and the request IDs of all current snapshots, which filters out
        most requests. Only the remaining IDs are looked up in the store's index of earlier runs.
        """
        if not isinstance(feed, DataFrame):
            feed = feed(self.source, self.store, self.call.now)
        if "db_name" in feed.columns:
            feed = feed.filter(F.col("db_name") == self.store.db_name)
        latest_manifest = self.state.newest_manifest.selectExpr(
            "request_id", f"{_LATEST_COMMIT_EXPR} AS source_commit_ts"
        )
        requests = unserved_requests(
            self.store.labelled(feed), latest_manifest, self.settings.high_water_mark
        )
        if earlier_runs := self.state.runs[:-1]:
            self.store.served.catch_up(earlier_runs)
            requests = freeze(requests)
            id_batches = (
                [request_id for (request_id,) in page]
                for page in pages(requests.select("request_id"))
            )
            if (
                served_ids := union_in_stages(
                    self.store.served.among(ids, earlier_runs) for ids in id_batches
                )
            ) is not None:
                requests = requests.join(served_ids, "request_id", "left_anti")
        return self.unscanned(self._narrowed(requests))

    def forced(self, objects: DataFrame, reason: str) -> DataFrame | None:
        """Return copy tasks for the ``objects`` found in the source, changed or not, or ``None`` if none are found."""
        matched_names = self._narrowed(self.store.labelled(objects)).select(*NAME_KEY)
        fingerprints = union_in_stages(
            self.source.fingerprints(list(map(tuple, page)))
            for page in pages(matched_names)
        )
        return (
            None
            if fingerprints is None
            else self._scanned(fingerprints).withColumn("reason", F.lit(reason))
        )

    def unscanned(self, requests: DataFrame) -> DataFrame:
        """Return copy tasks for ``requests`` without fingerprinting the source data."""
        return self._tasks(requests).selectExpr(
            "*", "CAST(NULL AS bigint) AS fingerprint", "'requested' AS reason"
        )

    def record(self, create_records: DataFrame | None) -> int | None:
        """Commit the manifest for the result of :meth:`copy` and return the run ID, or ``None`` if nothing was copied."""
        run_id = (
            None
            if create_records is None
            else _record_run(self.state, create_records, self.call.now)
        )
        self.call.note(
            "NOTHING TO COPY" if run_id is None else f"RECORDED RUN_ID: {run_id}"
        )
        return run_id

    def copy(self, tasks: DataFrame | None) -> DataFrame | None:
        """Run ``tasks`` and return their CREATE rows, or ``None`` if there are no tasks.

        Tasks are materialized first: if recomputed after a source change, the log would not match what was copied.
        """
        if tasks is None:
            return None
        tasks_df = freeze(with_location(tasks, self.call.session_id))
        copy_specs = tasks_df.selectExpr(
            *NAME_KEY,
            "table_type",
            "location",
            "fingerprint IS NOT NULL AS checked",
            "next_schema_name",
            "snapshot_name",
        )
        return union_in_stages(
            self._copy_page(tasks_df, page) for page in pages(copy_specs)
        )

    def _narrowed(self, requests: DataFrame) -> DataFrame:
        self.source, requests = self.source.narrowed(requests)
        return match_inventory(requests, self.store.labelled(self.source.inventory()))

    def _scanned(self, fingerprints: DataFrame) -> DataFrame:
        return self._tasks(
            full_scan_requests(self.store.labelled(fingerprints), self.call.now)
        )

    def _tasks(self, requests: DataFrame) -> DataFrame:
        extra_exprs = [f"{_LATEST_COMMIT_EXPR} AS newest_commit_ts"]
        tasks = assign_next_versions(
            requests, self.state.newest_manifest, self.settings.time_zone, extra_exprs
        )
        return tasks.withColumn(
            "newest_commit_ts", F.greatest("newest_commit_ts", "last_altered")
        )

    def _copy_page(self, tasks_df: DataFrame, page: Sequence[Row]) -> DataFrame:
        tasks_by_name = {(task.table_schema, task.table_name): task for task in page}
        locations = {name: task.location for name, task in tasks_by_name.items()}
        self.store.clear_leftovers(locations.values(), self.state)
        for name, task in tasks_by_name.items():
            self.call.detail(
                f"COPY {'.'.join(name)} TO {task.next_schema_name}.{task.snapshot_name}"
            )
        self.source.copy(locations, self.store.snapshots, self.settings.parallelism)

        snapshots = (
            self.source.snapshot(name, task.location, task.checked)
            for name, task in tasks_by_name.items()
        )
        stats = self.store.snapshots.measure(snapshots).withColumn(
            "last_commit_ts", instant(self.call.clock())
        )
        tables = [
            name for name, task in tasks_by_name.items() if task.table_type != VIEW
        ]
        return build_create_records(
            self._counted(tasks_df, tables),
            stats,
            ["location"],
            also=["reason", "newest_commit_ts"],
        )

    def _counted(self, tasks_df: DataFrame, tables: Sequence[ObjectName]) -> DataFrame:
        """Add the source ``row_count``, reusing the scan's count if available. Views get null, as in a catalog."""
        if "row_count" in tasks_df.columns:
            return tasks_df.withColumn(
                "row_count", F.expr(f"if(table_type = '{VIEW}', NULL, row_count)")
            )
        return tasks_df.join(self.source.row_counts(tables), list(NAME_KEY), "left")


def _record_run(state: LogState, create_records: DataFrame, now: datetime) -> int:
    run_id = state.next_run_id(now)
    state.append(
        build_run_manifest(state.newest_manifest, create_records, run_id, now),
        run_id,
        MANIFEST_KIND,
    )
    return run_id
