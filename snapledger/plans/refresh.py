"""REFRESH: publish a run's snapshots to consumers under the objects' original names."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.messages import RUN_MARKER
from snapledger.operators.publishing import merge_view_listing
from snapledger.plans.catalog import create_log_views, create_views
from snapledger.schemas import NAME_KEY
from snapledger.session import create_small_df, union_in_stages
from snapledger.storage.call_log import Call, CallLog
from snapledger.storage.store import Store
from snapledger.storage.target import Target


def publish_run(
    store: Store,
    target: Target,
    selector: int = 0,
    now: datetime | None = None,
    skip_missing: bool = False,
) -> int:
    """Publish a run and return its id. To roll back, publish an older run.

    Each schema in the run is fully replaced; other published schemas are unchanged. If publishing fails,
    consumers still see the previous state. Unless the store is read-only, the published snapshots are pinned
    to protect them from compaction.

    If the target has a catalog prefix, its SQL views and the views of the store's two logs are updated after the
    switch. If that step fails, the previous snapshots also stay pinned, and the next refresh repairs the views.

    Args:
        selector: A run id, 0 for the latest intact run, -1 for the intact run before it, and so on.
        skip_missing: Unpublish objects whose snapshots are missing instead of failing the refresh.
    """
    with CallLog(target.spark, target.root, store.db_name).record(
        "REFRESH", now, store.log_position
    ) as call:
        commit_count = store.log.length()
        run_id = store.resolve(selector)
        call.note(f"{RUN_MARKER}{run_id}")
        current_generation = target.generations.last()
        objects = store.database(store.manifest(run_id)).listing
        if not skip_missing:
            store.snapshots.require(objects)
        listing = objects.withColumn(
            "store_root", F.nullif("store_root", F.lit(target.root))
        )
        if current_generation is not None:
            listing = merge_view_listing(
                listing, target.generations.read([current_generation])
            )
        if (
            skip_missing
            and (missing_df := _find_missing_snapshots(store, objects, call))
            is not None
        ):
            objects, listing = (
                df.join(missing_df, "location", "left_anti")
                for df in (objects, listing)
            )
        new_generation = target.prepare(listing, store, current_generation)
        pin = (
            None
            if store.read_only
            else store.pins.hold(target.root, target.generations.read([new_generation]))
        )
        if store.log.length() != commit_count:
            # Raises if a concurrent compaction invalidated the run before the pins were visible.
            store.resolve(run_id)
        target.switch(new_generation, current_generation)
        _log_objects(call, objects)
        if prefix := target.catalog_prefix:
            create_views(target.published(), prefix)
            create_log_views(store, prefix)
        if pin is not None:
            store.pins.settle(target.root, pin)
        return run_id


def _find_missing_snapshots(
    store: Store, objects: DataFrame, call: Call
) -> DataFrame | None:
    """Log and return the ``location`` of each missing snapshot, or return ``None`` if none are missing."""

    def log_and_build_df(locations: list[str]) -> DataFrame:
        for location in locations:
            call.detail(f"SKIP MISSING: {location}")
        return create_small_df(
            store.spark, [(location,) for location in locations], "location string"
        )

    return union_in_stages(map(log_and_build_df, store.snapshots.missing(objects)))


def _log_objects(call: Call, objects: DataFrame) -> None:
    schemas = set()
    for schema, name, namespace, snapshot in objects.select(
        *NAME_KEY, "namespace", "snapshot_name"
    ).toLocalIterator():
        call.detail(f"PUBLISH {schema}.{name} FROM {namespace}.{snapshot}")
        schemas.add(schema)
    for schema in sorted(schemas):
        call.detail(f"PUBLISH SCHEMA: {schema}")
