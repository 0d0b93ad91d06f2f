"""Replicate a store to another location, so that runs can be published from the replica."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.errors import ConcurrentWrite
from snapledger.operators.history import IS_CREATED, IS_DROPPED
from snapledger.plans.compact import purge_dropped
from snapledger.schemas import SNAPSHOT
from snapledger.session import run_concurrently, pages
from snapledger.storage.call_log import Call
from snapledger.storage.snapshots import STORAGE_COLUMNS, Snapshot, location_for_call
from snapledger.storage.store import Store
from snapledger.storage.tables import Batch


def replicate_store(store: Store, replica: Store) -> None:
    """Incrementally replicate ``store`` to ``replica``, copying only the live snapshots that the replica is missing.

    Snapshots are copied before the log, so the replica never lists a run whose snapshots are still pending.
    Like a sync, each call writes to its own folders, so an interrupted call is safe to retry.
    """
    if replica.db_name != store.db_name:
        raise ValueError(
            f"a replica of {store.db_name} cannot be named {replica.db_name}"
        )
    call = Call("REPLICATE", None)
    source_batches = store.log.batches()
    replica_state = replica.state()
    if [batch.number for batch in replica_state.batches] != [
        batch.number for batch in source_batches[: len(replica_state.batches)]
    ]:
        raise ConcurrentWrite(f"{replica.root} has a history of its own")
    replica.claim()

    new_batches = source_batches[len(replica_state.batches) :]
    _replicate_snapshots(store.log.read(new_batches), store, replica, call)
    existing_locations = replica_state.rows.filter(IS_CREATED).selectExpr(
        *SNAPSHOT, "location AS held_at"
    )

    def stage_batch(batch: Batch) -> Batch:
        batch_df = store.log.read([batch]).join(
            existing_locations, list(SNAPSHOT), "left"
        )
        relocated_df = batch_df.withColumn(
            "location", F.coalesce("held_at", location_for_call(call.session_id))
        ).drop("held_at")
        return replica.log.stage(relocated_df, batch.number, batch.kind)

    replica_state.extend(run_concurrently(store.spark, stage_batch, new_batches))
    store.calls.copy_to(replica.calls)
    purge_dropped(replica, call)


def _replicate_snapshots(
    changes_df: DataFrame, store: Store, replica: Store, call: Call
) -> None:
    live_df = changes_df.filter(IS_CREATED).join(
        changes_df.filter(IS_DROPPED), "location", "left_anti"
    )
    for page in pages(
        live_df.select(
            *STORAGE_COLUMNS, location_for_call(call.session_id).alias("destination")
        )
    ):
        destinations = {Snapshot.of(entry): entry.destination for entry in page}
        for group, df in store.snapshots.scans(destinations):
            output_df = df.withColumn("stored_by", F.lit(str(call.session_id)))
            replica.snapshots.write_many(
                output_df,
                [destinations[snapshot] for snapshot in group],
                group[0].partition_columns,
            )
