"""A store's registry of the snapshots exposed by its targets. Compaction skips these pinned snapshots.

A refresh pins its new listing (``hold``) before switching consumers to it, and unpins earlier listings (``settle``)
once nothing references them. A target's last settled listing and all later ones are active, so an interrupted
refresh may leave extra snapshots pinned but never unpins one that is still in use.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.session import create_small_df
from snapledger.storage.files import FileSystem
from snapledger.storage.tables import Batch, BatchTable

PINS_SCHEMA = """
    target string, table_schema string, table_name string, run_id bigint, namespace string, version int, location string
"""

# Relative name for a target located at the store root, which keeps the folder relocatable.
OWN_FOLDER = "."


class PinRegistry:
    """Tracks pins for the store at ``store_root``. Each target has its own table, so refreshes never contend."""

    def __init__(self, spark: SparkSession, store_root: str):
        self._spark = spark
        self._store_root = store_root
        self._files = FileSystem(spark, f"{store_root}/pins")

    def hold(self, target_root: str, listing: DataFrame) -> Batch:
        """Pin the snapshots in a target's ``listing``, in addition to its existing pins."""
        target_name = self._name(target_root)
        table = self._table(target_name)
        pins_df = listing.withColumn("target", F.lit(target_name)).select(
            StructType.fromDDL(PINS_SCHEMA).names
        )
        return table.append(pins_df, table.length() + 1)

    def settle(self, target_root: str, batch: Batch) -> None:
        """Mark ``batch`` as settled, releasing the target's pins from earlier batches."""
        self._files.write_text(
            _settled_marker_path(self._table(self._name(target_root)), batch)
        )

    def release(self, target_root: str) -> None:
        """Release all pins of a target that is no longer read. Its folder does not need to exist."""
        if not self._table(self._name(target_root)).length():
            raise ValueError(
                f"{target_root} was never published from {self._store_root}"
            )
        self.settle(
            target_root,
            self.hold(target_root, create_small_df(self._spark, [], PINS_SCHEMA)),
        )

    def exist(self) -> bool:
        """Return whether the store has ever been published."""
        return self._files.exists(self._files.root)

    def read(self) -> DataFrame:
        """Return the active pins, with one row per ``target``, listing and snapshot."""
        folders = []
        for name in self._files.names(self._files.root):
            table = BatchTable(self._spark, f"{self._files.root}/{name}", PINS_SCHEMA)
            for batch in table.newest_first():
                folders.append(table.folder(batch))
                if self._files.exists(_settled_marker_path(table, batch)):
                    break
        return (
            self._spark.read.schema(PINS_SCHEMA).parquet(*folders)
            if folders
            else create_small_df(self._spark, [], PINS_SCHEMA)
        )

    def _name(self, target_root: str) -> str:
        root = FileSystem(self._spark, target_root).root
        return OWN_FOLDER if root == self._store_root else root

    def _table(self, target_name: str) -> BatchTable:
        return BatchTable(
            self._spark,
            f"{self._files.root}/{hashlib.sha256(target_name.encode()).hexdigest()[:32]}",
            PINS_SCHEMA,
        )


def _settled_marker_path(table: BatchTable, batch: Batch) -> str:
    return f"{table.root}/settled/{batch.name}"
