"""ADOPT: import the snapshots and object log of a legacy installation and continue its history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.errors import (
    ConcurrentWrite,
    ObjectNotFound,
    SnapshotMissing,
    UnreadableSource,
)
from snapledger.functions.sql import aliased_exprs
from snapledger.operators.history import (
    IS_DROPPED,
    IS_LISTED,
    IS_LIVE,
    summarize_snapshots,
)
from snapledger.schemas import OBJECT, OBJECT_LOG_SCHEMA, SNAPSHOT
from snapledger.session import run_concurrently, freeze, pages, union_in_stages
from snapledger.settings import DEFAULT_SETTINGS, Settings
from snapledger.sources.formats import Declaration
from snapledger.sources.tables import TableSource
from snapledger.storage.call_log import Call
from snapledger.storage.files import Workspace
from snapledger.storage.snapshots import STORAGE_COLUMNS, with_location
from snapledger.storage.store import DROPS_KIND, MANIFEST_KIND, LogState, Store
from snapledger.storage.tables import Batch

_METRIC_COLUMNS = ("fingerprint", "bytes", "row_count")


def adopt_store(
    log: DataFrame,
    folder: str,
    store: Store,
    now: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Import the history in ``log`` into ``store``, preserving run ids, namespaces and versions so rollbacks work.

    Live snapshots are copied into the store and their metrics recomputed, so the next sync compares the source with
    their content rather than with fingerprints from other software. ``log`` and ``folder`` are not modified. If a live
    snapshot is missing, nothing is committed. The import can be retried after an interruption, or rerun when the log
    has new rows, until the store has a run of its own.

    Args:
        log: The object log of a single database. Versions may be strings, and flags may be ``YES`` or ``NO``.
        folder: Contains each snapshot as the Parquet table ``<namespace>/<name>_<six-digit version>``.
    """
    with store.call("ADOPT", now) as call:
        state = store.state()
        history = freeze(_conform_log(store.labelled(log)))
        batches = _list_run_batches(history)
        existing_batches = batches[: len(state.batches)]
        new_batches = batches[len(state.batches) :]
        if existing_batches != [(batch.number, batch.kind) for batch in state.batches]:
            raise ConcurrentWrite(f"{store.root} has a history of its own")
        existing_df = state.rows.selectExpr(
            *SNAPSHOT,
            *STORAGE_COLUMNS,
            *(f"target_{name} AS {name}" for name in _METRIC_COLUMNS),
        )
        new_df = summarize_snapshots(history).join(
            existing_df, list(SNAPSHOT), "left_anti"
        )
        version_cols = aliased_exprs(
            next_schema_name="curr_schema_name", next_table_version="curr_table_version"
        )
        pending_df = freeze(
            with_location(new_df.select("*", *version_cols), call.session_id)
        )
        page_metrics = (
            _import_snapshots(page, folder, store, call, settings)
            for page in pages(pending_df.filter(IS_LIVE))
        )
        metrics_df = union_in_stages([store.snapshots.measure([]), *page_metrics])
        imported_df = pending_df.select(*SNAPSHOT, "location").join(
            metrics_df, "location", "left"
        )
        _commit_batches(
            _rebase_log(history, imported_df.unionByName(existing_df.distinct())),
            new_batches,
            state,
        )
        call.note(f"ADOPTED RUNS AND COMPACTIONS: {len(new_batches)}")


def _conform_log(log: DataFrame) -> DataFrame:
    """Cast ``log`` to the object log schema, treating timestamps without a time zone as UTC."""

    def build_cast_expr(name: str, data_type: str) -> str:
        if dict(log.dtypes)[name] == "timestamp_ntz":
            return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {name}))"
        return f"CAST({name} AS {data_type})"

    schema = StructType.fromDDL(OBJECT_LOG_SCHEMA)
    return log.select(
        *aliased_exprs(
            **{
                field.name: build_cast_expr(field.name, field.dataType.simpleString())
                for field in schema
            }
        )
    )


def _list_run_batches(history: DataFrame) -> list[tuple[int, str]]:
    """Return ``(run id, batch kind)`` pairs, ordered by run id."""
    not_null_expr = " AND ".join(
        f"{name} IS NOT NULL" for name in ("run_id", "action", *SNAPSHOT)
    )
    kind_expr = f"""CASE WHEN bool_and({not_null_expr} AND {IS_LISTED}) AND count(*) = count(DISTINCT {', '.join(OBJECT)})
                    THEN '{MANIFEST_KIND}' WHEN bool_and({not_null_expr} AND {IS_DROPPED}) THEN '{DROPS_KIND}' END"""
    batches = [
        tuple(run)
        for run in history.groupBy("run_id")
        .agg(*aliased_exprs(kind=kind_expr))
        .orderBy("run_id")
        .collect()
    ]
    if invalid_run_ids := [run_id for run_id, kind in batches if kind is None]:
        raise UnreadableSource(
            f"run {invalid_run_ids[0]} is no compaction, and has not one complete row per object"
        )
    return batches


def _import_snapshots(
    page: Sequence[Row], folder: str, store: Store, call: Call, settings: Settings
) -> DataFrame:
    """Copy a page of snapshots and return their metrics. ``folder`` is read as a source with a schema per namespace."""
    locations = {
        (entry.curr_schema_name, entry.snapshot_name): entry.location for entry in page
    }
    legacy_source = TableSource.from_folder(
        store.spark, folder, declared=dict.fromkeys(locations, Declaration("parquet"))
    )
    try:
        source = legacy_source.limited_to(locations)
    except ObjectNotFound as error:
        raise SnapshotMissing(str(error)) from error
    for name in locations:
        call.detail(f"ADOPT {'.'.join(name)}")
    source.copy(locations, store.snapshots, settings.parallelism)
    snapshots = (
        source.snapshot(name, location, checked=True)
        for name, location in locations.items()
    )
    return store.snapshots.measure(snapshots)


def _rebase_log(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply this store's locations and metrics to the log. Matching source and target fingerprints remain equal."""
    fingerprints_match = (
        "source_fingerprint = target_fingerprint AND fingerprint IS NOT NULL"
    )
    column_exprs = {
        **{
            f"target_{name}": f"coalesce({name}, target_{name})"
            for name in _METRIC_COLUMNS
        },
        "source_fingerprint": f"if({fingerprints_match}, fingerprint, source_fingerprint)",
        "reason": "'adopted'",
        "newest_commit_ts": f"max(source_commit_ts) OVER (PARTITION BY {', '.join(OBJECT)} ORDER BY run_id)",
    }
    return history.join(snapshots, list(SNAPSHOT)).withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )


def _commit_batches(
    log_df: DataFrame, batches: Sequence[tuple[int, str]], state: LogState
) -> None:
    """Commit one batch per run. Rows are first written sorted by run id, so each batch's scan can skip most data."""
    spark = log_df.sparkSession
    log = state.table
    workspace = Workspace(log_df.sparkSession, "adoption")
    freeze(log_df).orderBy("run_id").write.parquet(path := workspace.path("log"))
    sorted_df = spark.read.schema(log.schema).parquet(path)

    def stage_batch(batch: tuple[int, str]) -> Batch:
        return log.stage(sorted_df.filter(F.col("run_id") == batch[0]), *batch)

    state.extend(run_concurrently(spark, stage_batch, batches))
    workspace.remove(path)
