"""COMPACT: expire snapshots that are not referenced by a recent run or a target."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.names import snapshot_name
from snapledger.functions.sql import aliased_exprs
from snapledger.operators.history import IS_LISTED, IS_LIVE, summarize_snapshots
from snapledger.operators.retention import build_drop_records, find_expired_snapshots
from snapledger.session import PAGE_ROWS, run_concurrently, freeze, union_all
from snapledger.storage.call_log import Call
from snapledger.storage.snapshots import namespace_of, version_of
from snapledger.storage.store import DROPS_KIND, LogState, Store
from snapledger.storage.tables import Batch
from snapledger.storage.target import Target

# Callback invoked with each folder that is due for removal.
Reporter = Callable[[str], None]


def compact_store(
    store: Store,
    keep: int,
    now: datetime | None = None,
    spare: Sequence[Target] = (),
    report: Reporter | None = None,
) -> None:
    """Drop snapshots not referenced by the latest ``keep`` runs or by any target, and any namespaces left empty.

    The store tracks published snapshots through its pins. DROP rows are logged *before* anything is deleted, so
    a run never appears intact after its files are gone. An interrupted call is completed by the next one; a call
    with nothing to drop or purge changes nothing.

    Deletion is delegated to the store's ``remove`` callback. Without one, :func:`due_for_removal` lists the folders.

    Args:
        spare: Additional targets to protect. They have no pins because the store was read-only during their refreshes.
        report: Called with each folder from :func:`due_for_removal` before it is deleted.
    """
    with store.call("COMPACT", now) as call:
        drop_expired(store, keep, call, spare)
        purge_dropped(store, call, spare, report)


def drop_expired(
    store: Store, keep: int, call: Call, spare: Sequence[Target] = ()
) -> None:
    """Log DROP rows for expired snapshots, and mark the runs that later compactions can skip."""
    if keep < 1:
        raise ValueError("at least one run must be kept")
    state = store.state()
    uncompacted = _get_uncompacted_state(store, state)
    if not (expired_runs := uncompacted.runs[:-keep]):
        return
    # A manifest repeats each snapshot's CREATE row; the original may be in an already compacted run.
    manifest_df = uncompacted.rows.filter(IS_LISTED).withColumn(
        "action", F.lit("CREATE")
    )
    run_id = state.next_run_id(call.now)
    if (published_df := _get_published_snapshots(store, spare)) is not None:
        # Leave the last run that lists a published snapshot unmarked, so the snapshot can expire once unpublished.
        last_run_df = (
            manifest_df.join(published_df, "location", "left_semi")
            .groupBy("location")
            .agg(*aliased_exprs(run="max(run_id)"))
        )
        cutoff_run_id = last_run_df.agg(F.min("run")).first()[0]
        expired_runs = [
            run
            for run in expired_runs
            if cutoff_run_id is None or run.number < cutoff_run_id
        ]
        manifest_df = manifest_df.join(published_df, "location", "left_anti").select(
            *manifest_df.columns
        )
    drops_df = freeze(
        build_drop_records(
            manifest_df,
            find_expired_snapshots(uncompacted.rows, keep),
            run_id,
            call.now,
        )
    )
    if not drops_df.isEmpty():
        state.append(drops_df, run_id, DROPS_KIND)
    if expired_runs:
        store.files.write_text(_compacted_marker_path(store, expired_runs[-1]))


def purge_dropped(
    store: Store,
    call: Call,
    spare: Sequence[Target] = (),
    report: Reporter | None = None,
) -> None:
    """Delete dropped folders via ``store.remove`` if set, log how many remain, and mark fully purged compactions."""
    unpurged_batches = _list_unpurged_batches(store)
    remaining_counts = Counter()
    blocked_compactions = set()
    for page in batched(_iter_removals(store, unpurged_batches, spare), PAGE_ROWS):
        blocked_compactions.update(
            removal.compaction for removal in page if removal.exposed
        )
        eligible = [removal for removal in page if not removal.exposed]
        top_level = [removal for removal in eligible if not removal.goes_with_namespace]
        if report is not None:
            for folder in _list_existing_paths(store, eligible):
                report(folder)
        if store.remove is None:
            existing_folders = store.snapshots.present(
                removal.folder for removal in top_level
            )
            remaining_counts.update(
                removal.compaction
                for removal in top_level
                if removal.folder in existing_folders
            )
        else:
            run_concurrently(
                store.spark,
                store.remove,
                [store.snapshots.path(removal.folder) for removal in top_level],
            )
            for removal in eligible:
                call.detail(removal.line)
    for batch in unpurged_batches:
        if (
            not remaining_counts[batch.number]
            and batch.number not in blocked_compactions
        ):
            store.files.write_text(f"{store.root}/swept/{batch.name}")
    if remaining_counts:
        call.note(f"FOLDERS DUE FOR REMOVAL: {remaining_counts.total()}")


def due_for_removal(store: Store, spare: Sequence[Target] = ()) -> Iterator[str]:
    """Yield the remaining folders of dropped snapshots, followed by those of the namespaces left empty.

    The result is valid only until the next sync, which may write a new snapshot to an old namespace.
    """
    eligible = (
        removal
        for removal in _iter_removals(store, _list_unpurged_batches(store), spare)
        if not removal.exposed
    )
    for page in batched(eligible, PAGE_ROWS):
        yield from _list_existing_paths(store, page)


class _Removal(NamedTuple):
    """A snapshot or namespace dropped by a compaction."""

    compaction: int
    line: str
    folder: str
    goes_with_namespace: bool = False
    exposed: bool = False


def _get_uncompacted_state(store: Store, state: LogState) -> LogState:
    """Return the log after the latest fully compacted run. It still lists every live snapshot."""
    last_compacted = next(
        (
            run
            for run in reversed(state.runs)
            if store.files.exists(_compacted_marker_path(store, run))
        ),
        None,
    )
    return LogState(
        state.table,
        [
            batch
            for batch in state.batches
            if last_compacted is None or batch > last_compacted
        ],
    )


def _compacted_marker_path(store: Store, run: Batch) -> str:
    return f"{store.root}/compacted/{run.name}"


def _get_published_snapshots(store: Store, spare: Sequence[Target]) -> DataFrame | None:
    """Return the ``namespace`` and ``location`` of every published snapshot, or ``None`` if there are no targets."""
    listings = [target.published().listing for target in spare] + (
        [store.pins.read()] if store.pins.exist() else []
    )
    return (
        union_all(listing.select("namespace", "location") for listing in listings)
        if listings
        else None
    )


def _list_unpurged_batches(store: Store) -> list[Batch]:
    purged_names = set(store.files.names(f"{store.root}/swept"))
    return [
        batch
        for batch in store.log.batches()
        if batch.kind == DROPS_KIND and batch.name not in purged_names
    ]


def _list_existing_paths(store: Store, removals: Iterable[_Removal]) -> list[str]:
    folders = [removal.folder for removal in removals]
    existing_folders = store.snapshots.present(folders)
    return [
        store.snapshots.path(folder) for folder in folders if folder in existing_folders
    ]


def _iter_removals(
    store: Store, batches: Sequence[Batch], spare: Sequence[Target]
) -> Iterator[_Removal]:
    """Yield each snapshot dropped by ``batches``, followed by each namespace left empty.

    Pins are re-read here, after the DROP rows are committed. A refresh writes its pins before checking for DROP
    rows, so when a refresh and a compaction run concurrently, at least one detects the other.
    """
    if not batches:
        return
    active_namespaces = (
        summarize_snapshots(_get_uncompacted_state(store, store.state()).rows)
        .filter(IS_LIVE)
        .select("curr_schema_name")
    )
    drops_df = store.log.read(batches).select(
        "run_id", "curr_schema_name", "location", snapshot_name().alias("name")
    )
    if (published_df := _get_published_snapshots(store, spare)) is None:
        drops_df = drops_df.withColumn("exposed", F.lit(False))
    else:
        drops_df = drops_df.join(
            published_df.selectExpr("location", "true AS exposed").distinct(),
            "location",
            "left",
        )
        active_namespaces = active_namespaces.union(published_df.select("namespace"))
    drops_df = drops_df.join(
        active_namespaces.distinct().withColumn("in_use", F.lit(True)),
        "curr_schema_name",
        "left",
    )
    namespace_removals: dict[str, _Removal] = {}
    for drop in drops_df.toLocalIterator():
        namespace = drop.curr_schema_name
        folder = version_of(drop.location)
        yield _Removal(
            drop.run_id,
            f"DROP TABLE: {namespace}.{drop.name}",
            folder,
            not drop.in_use,
            bool(drop.exposed),
        )
        if not drop.in_use:
            namespace_removals[namespace] = _Removal(
                drop.run_id, f"DROP SCHEMA: {namespace}", namespace_of(drop.location)
            )
    yield from namespace_removals.values()
