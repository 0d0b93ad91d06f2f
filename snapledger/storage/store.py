"""The store for one source database: its snapshots, object log and call log."""

from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.errors import ConcurrentWrite, ReadOnlyStore, RunNotFound
from snapledger.functions.times import epoch_millis
from snapledger.operators.publishing import build_manifest_views
from snapledger.operators.runs import resolve_run
from snapledger.schemas import OBJECT_LOG_SCHEMA
from snapledger.session import create_small_df
from snapledger.storage.call_log import Call, CallLog
from snapledger.storage.database import Database
from snapledger.storage.files import FileSystem, WriteOnceSetting, Remover, Workspace
from snapledger.storage.pins import PinRegistry
from snapledger.storage.served import REQUEST_INDEX_OPTIONS, ServedRequestIndex
from snapledger.storage.snapshots import (
    STORAGE_COLUMNS,
    STORAGE_SCHEMA,
    SnapshotFolder,
    namespace_of,
    version_of,
)
from snapledger.storage.tables import Batch, BatchTable

# A store's log also records why each snapshot was created and how it is stored, and carries forward the latest source
# commit timestamp ever logged for its object.
STORE_LOG_SCHEMA = (
    f"{OBJECT_LOG_SCHEMA}, reason string, {STORAGE_SCHEMA}, newest_commit_ts timestamp"
)

# Log batch kinds: the manifest of a run, or the DROP rows of a compaction.
MANIFEST_KIND = "manifest"
DROPS_KIND = "drops"

DEFAULT_DB_NAME = "LOCAL"


@dataclass(frozen=True)
class LogState:
    """A point-in-time view of the object log. A call uses it for all reads and commits, never newer state."""

    table: BatchTable
    batches: list[Batch]

    @property
    def runs(self) -> list[Batch]:
        return [batch for batch in self.batches if batch.kind == MANIFEST_KIND]

    @cached_property
    def rows(self) -> DataFrame:
        return self.table.read(self.batches)

    @cached_property
    def newest_manifest(self) -> DataFrame:
        """The latest row of every object, without reading the log's history."""
        return self.table.read(self.runs[-1:])

    def next_run_id(self, now: datetime) -> int:
        """Return ``now`` in epoch milliseconds, advanced if needed to keep ids strictly increasing."""
        return max(
            [epoch_millis(now), *(batch.number + 1 for batch in self.batches[-1:])]
        )

    def require_current(self) -> None:
        """Raise ``ConcurrentWrite`` if another call has committed since this state was read."""
        if self.table.length() != len(self.batches):
            raise ConcurrentWrite(
                f"{self.table.root} has moved on since this call began"
            )

    def append(self, df: DataFrame, run_id: int, kind: str) -> None:
        self.extend([self.table.stage(df, run_id, kind)])

    def extend(self, staged_batches: Iterable[Batch]) -> None:
        """Commit staged batches in order."""
        for previous_batch, batch in pairwise(
            [max(self.batches, default=None), *staged_batches]
        ):
            self.table.commit(batch, after=previous_batch)


class Store:
    """A snapshot store in the directory ``root``, which is created on first write.

    Supports one sync or compaction at a time and any number of concurrent readers. All stored paths are relative,
    so a copy of the directory is a valid store.

    Args:
        db_name: Database name used in the logs. Set permanently by the first call and optional afterwards.
        remove: Callback that deletes a directory. Without it, the library deletes nothing under a user-supplied
            root: compaction logs its DROP rows and reports the directories eligible for deletion.
        read_only: Disallow writes, e.g. on a replica. Refreshes then create no pins.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        db_name: str | None = None,
        remove: Remover | None = None,
        read_only: bool = False,
    ):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.root
        self.remove = remove
        self.read_only = read_only
        self._name = WriteOnceSetting(self.files, "db_name")
        if (stored_name := self._name.stored()) and db_name not in (None, stored_name):
            raise ValueError(
                f"{self.root} is the store of {stored_name}, not of {db_name}"
            )
        self.db_name = stored_name or db_name or DEFAULT_DB_NAME
        self.snapshots = SnapshotFolder(spark, self.root)
        self.log = BatchTable(
            spark, f"{self.root}/object_log", STORE_LOG_SCHEMA, REQUEST_INDEX_OPTIONS
        )
        self.served = ServedRequestIndex(self.log, self.root)
        self.calls = CallLog(spark, self.root, self.db_name)
        self.pins = PinRegistry(spark, self.root)

    @classmethod
    def inside(
        cls, workspace: Workspace, name: str = "store", db_name: str | None = None
    ) -> "Store":
        """Open the store ``name`` in a workspace. This job owns the workspace, so snapshot deletion is enabled."""
        return cls(workspace.spark, workspace.path(name), db_name, workspace.remove)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Set the ``db_name`` column to this store's database name."""
        return df.withColumn("db_name", F.lit(self.db_name))

    def state(self) -> LogState:
        return LogState(self.log, self.log.batches())

    def run_ids(self) -> list[int]:
        """Return all run ids, oldest first."""
        return [batch.number for batch in self.state().runs]

    def log_position(self) -> int | None:
        last_batch = self.log.last()
        return None if last_batch is None else last_batch.number

    def claim(self) -> None:
        """Check that the store is writable and persist the database name before the first write."""
        if self.read_only:
            raise ReadOnlyStore(f"{self.root} was opened read-only")
        self._name.fix(self.db_name)

    def call(self, method: str, now: datetime | None) -> AbstractContextManager[Call]:
        """Log a call that writes to this store."""
        self.claim()
        return self.calls.record(method, now, self.log_position)

    def manifest(self, run_id: int) -> DataFrame:
        """Return the log rows of a run, or an empty DataFrame if the run does not exist."""
        return self.log.read(
            [batch for batch in self.state().runs if batch.number == run_id]
        )

    def resolve(self, selector: int) -> int:
        """Resolve a selector (a run id, 0 for the latest run, -1 for the previous one) to the id of an intact run."""
        state = self.state()
        run_ids = [batch.number for batch in reversed(state.runs)]
        if len(run_ids) < len(state.batches) and selector != 0:
            selector_df = create_small_df(
                self.spark,
                [(self.db_name, selector)],
                "db_name string, selector bigint",
            )
            run = resolve_run(state.rows, selector_df).first()
            if run.status == "compacted":
                raise RunNotFound(f"run {selector} has lost snapshots to compaction")
            run_id = run.run_id
        else:
            # The latest run is always intact, as are all runs before any compaction has happened.
            run_id = next(
                (
                    run_id
                    for offset, run_id in enumerate(run_ids)
                    if selector in (-offset, run_id)
                ),
                None,
            )
        if run_id is None:
            raise RunNotFound(f"no intact run for selector {selector}")
        return run_id

    def as_of(self, selector: int = 0) -> Database:
        """Return the source database as of the selected run (time travel)."""
        return self.database(self.manifest(self.resolve(selector)))

    def database(self, log_df: DataFrame) -> Database:
        """Build a ``Database`` from the snapshots referenced by the given object log rows."""
        views_df = build_manifest_views(
            log_df.selectExpr("*", "curr_table_version AS version"),
            "version",
            *STORAGE_COLUMNS,
        )
        return Database(views_df.withColumn("store_root", F.lit(self.root)), self.root)

    def clear_leftovers(self, locations: Iterable[str], state: LogState) -> None:
        """Delete orphaned files from earlier attempts to write versions not yet recorded in ``state``.

        Without a ``remove`` callback, they remain alongside the new snapshots and are never read.
        """
        if self.remove is None:
            return
        version_dirs = set(map(version_of, locations))
        existing_dirs = {
            f"{namespace}/{name}"
            for namespace in set(map(namespace_of, version_dirs))
            for name in self.files.names(self.snapshots.path(namespace))
        }
        # If the state is stale, an apparent orphan may be a snapshot committed by another call.
        state.require_current()
        for orphan_dir in existing_dirs & version_dirs:
            self.remove(self.snapshots.path(orphan_dir))
