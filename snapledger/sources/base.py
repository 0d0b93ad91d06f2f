"""The interface a source database must implement to be synced."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from snapledger.storage.snapshots import Snapshot, SnapshotFolder

# An object's schema and name.
ObjectName = tuple[str, str]


class DiscoveryResult[T](NamedTuple):
    """The objects discovered in a database, and the paths skipped because they were not recognised as objects."""

    tables: Mapping[ObjectName, T]
    passed_over: Sequence[str] = ()


class Source(ABC):
    """A database of tables and views. Its DataFrames identify objects by ``table_schema`` and ``table_name``."""

    def reopened(self) -> "Source":
        """Return this source without cached state from earlier reads. Called at the start of every sync."""
        return self

    def narrowed(self, requests: DataFrame) -> tuple["Source", DataFrame]:
        """Return a source containing at least the requested objects, and the ``requests`` to use downstream.

        Sources with a per-object discovery cost exclude objects that were not requested.
        """
        return self, requests

    def passed_over(self) -> Sequence[str]:
        """Return the paths skipped during discovery because they are not objects. A full sync logs them."""
        return ()

    def snapshot(self, name: ObjectName, location: str, checked: bool) -> Snapshot:
        """Return metadata for the snapshot that :meth:`copy` writes to an object's location."""
        return Snapshot(
            location, self.row_schema(name), self.partition_columns(name), checked
        )

    @abstractmethod
    def inventory(self) -> DataFrame:
        """List every object with ``table_type``, ``bytes`` and ``last_altered``, where known. Reads no rows."""

    @abstractmethod
    def fingerprints(self, names: Sequence[ObjectName] | None = None) -> DataFrame:
        """Return the inventory (only ``names``, if given) with ``row_count`` and ``fingerprint`` (null if unchecked)."""

    @abstractmethod
    def row_counts(self, names: Sequence[ObjectName]) -> DataFrame:
        """Return the ``row_count`` of the given objects without reading any others."""

    @abstractmethod
    def row_schema(self, name: ObjectName) -> str:
        """Return an object's schema in the format of :func:`snapledger.functions.hashing.row_schema`."""

    @abstractmethod
    def partition_columns(self, name: ObjectName) -> tuple[str, ...]:
        """Return the partition columns of an object's snapshot, outermost first."""

    @abstractmethod
    def copy(
        self,
        locations: Mapping[ObjectName, str],
        snapshots: SnapshotFolder,
        parallelism: int,
    ) -> None:
        """Write each object in full to its location."""
