"""The publish target: a consumer-facing layer that maps source object names to a store's snapshots."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from snapledger.storage.call_log import CallLog
from snapledger.storage.database import LISTING_SCHEMA, Database
from snapledger.storage.files import FileSystem, WriteOnceSetting, Remover, Workspace
from snapledger.storage.store import DEFAULT_DB_NAME, Store
from snapledger.storage.tables import Batch, BatchTable


class Target:
    """The published layer in the directory ``root``, which may be the same as the store's root.

    Each refresh writes a complete new listing and publishes it in one atomic commit, so consumers never see a mix
    of generations. No snapshot data is copied.

    Args:
        remove: Callback that deletes a directory. Used to clean up listings staged by an interrupted refresh.
        catalog_prefix: If set, every refresh also updates the SQL views in schemas with this prefix. Persisted by
            the first refresh that uses it and optional afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        remove: Remover | None = None,
        catalog_prefix: str | None = None,
    ):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.root
        self.remove = remove
        self.generations = BatchTable(spark, f"{self.root}/published", LISTING_SCHEMA)
        self._prefix = WriteOnceSetting(self.files, "catalog_prefix")
        self._asked_prefix = catalog_prefix
        if catalog_prefix not in (None, self.catalog_prefix):
            raise ValueError(
                f"{self.root} is published under the prefix {self.catalog_prefix}, not {catalog_prefix}"
            )

    @classmethod
    def inside(cls, workspace: Workspace, name: str = "target") -> "Target":
        """Open the target ``name`` in a workspace."""
        return cls(workspace.spark, workspace.path(name), remove=workspace.remove)

    @property
    def catalog_prefix(self) -> str | None:
        return self._prefix.stored() or self._asked_prefix

    def published(self) -> Database:
        """Return the currently published database. Later refreshes do not affect the result."""
        return Database(
            self.generations.read(list(islice(self.generations.newest_first(), 1))),
            self.root,
        )

    def object_log(self) -> DataFrame:
        """Return the object log of the store most recently published to this target."""
        return self._store().log.read()

    def store_calls(self) -> DataFrame:
        """Return the call log of the store most recently published to this target."""
        return self._store().calls.read()

    def calls(self) -> DataFrame:
        """Return the target's own call log, which records its refreshes."""
        return CallLog(self.spark, self.root, DEFAULT_DB_NAME).read()

    def prepare(
        self, listing_df: DataFrame, store: Store, after: Batch | None
    ) -> Batch:
        """Stage the generation that follows ``after`` without publishing it."""
        batch_id = 1 if after is None else after.number + 1
        return self.generations.stage(
            listing_df, batch_id, note="" if store.root == self.root else store.root
        )

    def switch(self, generation: Batch, after: Batch | None) -> None:
        """Publish a staged generation to all consumers."""
        if self._asked_prefix:
            self._prefix.fix(self._asked_prefix)
        self.generations.commit(generation, after)
        if self.remove is not None:
            for path in self.generations.abandoned():
                self.remove(path)

    def _store(self) -> Store:
        generation = self.generations.last()
        store_root = generation and self.generations.note(generation)
        return Store(self.spark, store_root or self.root)
