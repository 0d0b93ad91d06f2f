"""Sources for tables and views with heterogeneous schemas, backed by a folder, a catalog, or DataFrames."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched
from operator import call

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.functions.hashing import row_schema
from snapledger.functions.sql import aliased_exprs
from snapledger.operators.fingerprints import fingerprint_tables
from snapledger.schemas import BASE_TABLE, NAME_KEY, SYSTEM_SCHEMA, VIEW
from snapledger.session import (
    UNION_WIDTH,
    run_concurrently,
    freeze,
    create_small_df,
    union_group_results,
)
from snapledger.sources import catalogs
from snapledger.sources.base import ObjectName, Source, DiscoveryResult
from snapledger.sources.catalogs import CatalogObject, ObjectDependencies
from snapledger.sources.folders import SourceFolder
from snapledger.sources.formats import Declaration, StoredTable
from snapledger.sources.listing import FileState, get_file_states
from snapledger.sources.shapes import (
    SchemaGroup,
    read_footer_row_counts,
    is_plain_parquet,
    group_tables_by_schema,
)
from snapledger.storage.snapshots import SnapshotFolder, get_safe_partition_columns

_NAME_SCHEMA = "table_schema string, table_name string"
_FINGERPRINT_SCHEMA = f"{_NAME_SCHEMA}, row_count bigint, fingerprint bigint"


@dataclass(frozen=True)
class SourceTable:
    """A source table or view, loaded lazily when a sync needs its rows.

    Attributes:
        path: Location of its data files, if any. Used to get its size and last modification time.
        checked: Whether fingerprinting is enabled. If not, every full sync copies it.
        partition_by: Partition columns for its snapshots.
        origin: The folder or catalog entry it represents.
    """

    open: Callable[[], DataFrame]
    table_type: str = BASE_TABLE
    path: str | None = None
    checked: bool = True
    partition_by: Sequence[str] = ()
    origin: StoredTable | CatalogObject | None = None

    @classmethod
    def of(cls, df: DataFrame, partition_by: Sequence[str] = ()) -> "SourceTable":
        return cls(lambda: df, partition_by=partition_by)

    @classmethod
    def view(cls, df: DataFrame) -> "SourceTable":
        """Wrap a DataFrame as a view. Its result is fingerprinted and stored, and it has no size of its own."""
        return cls(lambda: df, VIEW)

    @cached_property
    def rows(self) -> DataFrame:
        return self.open()


Tables = Mapping[ObjectName, SourceTable | DataFrame]
# Discovers a database's current objects: at least those with the given names, or all of them if passed None.
Discovery = Callable[[Collection[ObjectName] | None], DiscoveryResult[SourceTable]]


class TableSource(Source):
    """A database of objects keyed by schema and name. A discovery function, if given, is rerun for every sync."""

    def __init__(self, spark: SparkSession, tables: Tables | Discovery):
        self.spark = spark
        self._discover: Discovery = (
            tables
            if callable(tables)
            else lambda requested: DiscoveryResult(_to_source_tables(tables))
        )
        self._copied: dict[ObjectName, Observation] = {}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        schema: str = "MAIN",
        only: Collection[str] | None = None,
        ignore: Collection[str] = (),
        declared: Mapping[ObjectName, Declaration] | None = None,
    ) -> "TableSource":
        """Create a source from a folder. See :mod:`snapledger.sources.folders` for discovery rules and arguments."""
        source = SourceFolder(spark, folder, schema, only, ignore, declared or {})
        source.require()

        def to_source_table(stored: StoredTable) -> SourceTable:
            partition_cols = stored.partitions.names
            return SourceTable(
                partial(stored.load, spark),
                path=stored.path,
                partition_by=partition_cols,
                origin=stored,
            )

        def discover(
            requested: Collection[ObjectName] | None,
        ) -> DiscoveryResult[SourceTable]:
            tables, skipped = source.discover(requested)
            return DiscoveryResult(
                {name: to_source_table(stored) for name, stored in tables.items()},
                skipped,
            )

        return cls(spark, discover)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, schemas: Collection[str]
    ) -> "TableSource":
        """Create a source from the tables and permanent views of ``schemas`` in the session's current catalog."""

        def to_source_table(entry: CatalogObject) -> SourceTable:
            return SourceTable(
                entry.load,
                entry.table_type,
                entry.path,
                partition_by=entry.layout,
                origin=entry,
            )

        def discover(
            requested: Collection[ObjectName] | None,
        ) -> DiscoveryResult[SourceTable]:
            return DiscoveryResult(
                {
                    entry.name: to_source_table(entry)
                    for entry in catalogs.discover(spark, schemas, requested)
                }
            )

        return cls(spark, discover)

    @cached_property
    def tables(self) -> dict[ObjectName, SourceTable]:
        """The objects outside the system schema, cached from the first discovery."""
        return {
            name: table
            for name, table in self._stock.tables.items()
            if name[0] != SYSTEM_SCHEMA
        }

    def with_tables(self, tables: Tables) -> "TableSource":
        """Return a new source with the given objects added or replaced."""
        return self._edited(
            lambda discovered: {**discovered, **_to_source_tables(tables)}
        )

    def without(self, *names: ObjectName) -> "TableSource":
        """Return a new source that excludes the named objects from the sync."""
        return self._edited(
            lambda discovered: {
                name: table for name, table in discovered.items() if name not in names
            }
        )

    def unchecked(self, *names: ObjectName) -> "TableSource":
        """Return a new source with fingerprinting disabled for the named objects, e.g. those that always change."""
        return self._edited(
            lambda discovered: {
                **discovered,
                **{
                    name: replace(discovered[name], checked=False)
                    for name in names
                    if name in discovered
                },
            }
        )

    def limited_to(self, names: Collection[ObjectName]) -> "TableSource":
        """Return a source of the named objects that exist. Uses cached tables if present, else discovers only these."""
        discovered = (
            self.tables if "tables" in vars(self) else self._discover(names).tables
        )
        return TableSource(
            self.spark,
            {name: table for name, table in discovered.items() if name in names},
        )

    def reopened(self) -> "TableSource":
        return TableSource(self.spark, self._discover)

    def narrowed(self, requests: DataFrame) -> tuple["TableSource", DataFrame]:
        requests = freeze(requests)
        return (
            self.limited_to(
                set(map(tuple, requests.select(*NAME_KEY).toLocalIterator()))
            ),
            requests,
        )

    def passed_over(self) -> Sequence[str]:
        return self._stock.passed_over

    def inventory(self) -> DataFrame:
        return self._inventory(self.tables)

    def fingerprints(self, names: Sequence[ObjectName] | None = None) -> DataFrame:
        names = list(self.tables) if names is None else names
        return self._inventory(names).join(
            self._contents(names, hashing=True), list(NAME_KEY), "left"
        )

    def fingerprint_tables(self) -> DataFrame:
        """Compute ``row_count`` and ``fingerprint`` for every object, batching multiple tables per job."""
        return self.fingerprints().select(*NAME_KEY, "row_count", "fingerprint")

    def row_counts(self, names: Sequence[ObjectName]) -> DataFrame:
        """Return row counts, reusing the metrics observed while copying individual tables."""
        observed_counts = [
            (*name, self._copied[name].get["rows"], None)
            for name in names
            if name in self._copied
        ]
        remaining_df = self._contents(
            [name for name in names if name not in self._copied], hashing=False
        )
        return (
            create_small_df(self.spark, observed_counts, _FINGERPRINT_SCHEMA)
            .unionByName(remaining_df)
            .drop("fingerprint")
        )

    def catalog_inventory(self, catalog: str) -> DataFrame:
        """Return each object's type, row count, size and last modification time, labeled with ``catalog``."""
        return (
            self.inventory()
            .join(self._contents(self.tables, hashing=False), list(NAME_KEY), "left")
            .withColumn("table_catalog", F.lit(catalog))
            .select(
                "table_name",
                "table_catalog",
                "table_schema",
                "table_type",
                "row_count",
                "bytes",
                "last_altered",
            )
        )

    def input_states(self) -> DataFrame:
        """Return each object's ``bytes`` and ``input_state``, a hash of its inputs' definitions and file states.

        No rows are read. The state is null if definitions and files do not fully describe the object's inputs.
        """
        origins = [
            table.origin
            for table in self.tables.values()
            if isinstance(table.origin, CatalogObject)
        ]
        dependencies = dict(
            run_concurrently(
                self.spark, lambda origin: (origin.name, origin.inputs()), origins
            )
        )
        file_states = self._file_states(
            self.tables,
            also={path for deps in dependencies.values() for path in deps.paths},
        )

        def hash_inputs(name: ObjectName, table: SourceTable) -> str | None:
            default_deps = ObjectDependencies(
                frozenset(), frozenset([table.path]), complete=table.path is not None
            )
            definitions, paths, complete = dependencies.get(name, default_deps)
            payload = sorted(definitions), [file_states[path] for path in sorted(paths)]
            return (
                hashlib.sha256(repr(payload).encode()).hexdigest() if complete else None
            )

        states = [
            (*name, file_states[table.path].bytes, hash_inputs(name, table))
            for name, table in self.tables.items()
        ]
        return create_small_df(
            self.spark, states, f"{_NAME_SCHEMA}, bytes bigint, input_state string"
        )

    def row_schema(self, name: ObjectName) -> str:
        return row_schema(self._columns(name))

    def partition_columns(self, name: ObjectName) -> tuple[str, ...]:
        return get_safe_partition_columns(
            self._columns(name), self.tables[name].partition_by
        )

    def copy(
        self,
        locations: Mapping[ObjectName, str],
        snapshots: SnapshotFolder,
        parallelism: int,
    ) -> None:
        def copy_table(name: ObjectName) -> None:
            observation = Observation()
            df = self.tables[name].rows.observe(
                observation, *aliased_exprs(rows="count(*)")
            )
            snapshots.write(df, locations[name], self.partition_columns(name))
            self._copied[name] = observation

        def copy_schema_group(group: SchemaGroup, names: list[ObjectName]) -> None:
            group.packed(self.spark, names).copy(
                {name: locations[name] for name in names}, snapshots, parallelism
            )

        ungrouped, groups = self._by_shape(locations)
        jobs = [
            *(partial(copy_schema_group, *group) for group in groups.items()),
            *(partial(copy_table, name) for name in ungrouped),
        ]
        run_concurrently(self.spark, call, jobs, parallelism)

    @cached_property
    def _stock(self) -> DiscoveryResult[SourceTable]:
        return self._discover(None)

    @cached_property
    def _stored(self) -> dict[ObjectName, StoredTable]:
        return {
            name: table.origin
            for name, table in self.tables.items()
            if isinstance(table.origin, StoredTable)
        }

    @cached_property
    def _shapes(self) -> dict[ObjectName, SchemaGroup]:
        return {
            name: group
            for group in group_tables_by_schema(self.spark, self._stored)
            for name in group.tables
        }

    def _edited(
        self,
        transform: Callable[
            [Mapping[ObjectName, SourceTable]], Mapping[ObjectName, SourceTable]
        ],
    ) -> "TableSource":
        def discover(
            requested: Collection[ObjectName] | None,
        ) -> DiscoveryResult[SourceTable]:
            tables, skipped = self._discover(requested)
            return DiscoveryResult(transform(tables), skipped)

        return TableSource(self.spark, discover)

    def _columns(self, name: ObjectName) -> StructType:
        return (
            self._shapes[name].columns
            if name in self._shapes
            else self.tables[name].rows.schema
        )

    def _by_shape(
        self, names: Iterable[ObjectName]
    ) -> tuple[list[ObjectName], dict[SchemaGroup, list[ObjectName]]]:
        """Split objects into those that need an individual scan and those grouped by a shared schema."""
        groups = defaultdict(list)
        for name in names:
            groups[self._shapes.get(name)].append(name)
        return groups.pop(None, []), groups

    def _file_states(
        self, names: Iterable[ObjectName], also: Collection[str] = ()
    ) -> dict[str | None, FileState]:
        """Return file states by path, reusing those from folder discovery and fetching the rest in one job."""
        cached = {None: FileState()} | {
            table.path: table.state for table in self._stored.values()
        }
        return cached | get_file_states(
            self.spark,
            {*(self.tables[name].path for name in names), *also} - cached.keys(),
        )

    def _inventory(self, names: Collection[ObjectName]) -> DataFrame:
        file_states = self._file_states(names)
        tables = {name: self.tables[name] for name in names}
        rows = [
            (*name, table.table_type, *file_states[table.path])
            for name, table in tables.items()
        ]
        schema = f"{_NAME_SCHEMA}, table_type string, bytes bigint, micros bigint, digest bigint"
        inventory_df = create_small_df(self.spark, rows, schema)
        return inventory_df.selectExpr(
            *NAME_KEY, "table_type", "bytes", "timestamp_micros(micros) AS last_altered"
        )

    def _contents(self, names: Iterable[ObjectName], hashing: bool) -> DataFrame:
        """Compute ``row_count`` and ``fingerprint`` with one job per schema group and per batch of other tables.

        Views are evaluated for fingerprinting, but never just for a row count.
        """
        to_hash = {name for name in names if hashing and self.tables[name].checked}
        to_count = [
            name
            for name in names
            if name not in to_hash and self.tables[name].table_type != VIEW
        ]
        (to_scan, hash_groups), (ungrouped, count_groups) = self._by_shape(
            sorted(to_hash)
        ), self._by_shape(to_count)
        parquet_names = {
            name
            for name in ungrouped
            if name in self._stored and is_plain_parquet(self._stored[name])
        }
        to_scan += [name for name in ungrouped if name not in parquet_names]
        jobs = [
            *(partial(self._scan_alike, *group, True) for group in hash_groups.items()),
            *(
                partial(self._scan_alike, *group, False)
                for group in count_groups.items()
            ),
            *(
                partial(self._scan, batch, to_hash)
                for batch in batched(to_scan, UNION_WIDTH)
            ),
        ]
        footer_counts = run_concurrently(
            self.spark, self._count, batched(sorted(parquet_names), UNION_WIDTH)
        )
        footer_counts_df = create_small_df(
            self.spark,
            [row for batch in footer_counts for row in batch],
            _FINGERPRINT_SCHEMA,
        )
        return (
            footer_counts_df.unionByName(union_group_results(self.spark, call, jobs))
            if jobs
            else footer_counts_df
        )

    def _scan_alike(
        self, group: SchemaGroup, names: list[ObjectName], hashing: bool
    ) -> DataFrame:
        return (
            group.packed(self.spark, names, hashing)
            .fingerprints()
            .select(*NAME_KEY, "row_count", "fingerprint")
        )

    def _scan(
        self, names: Sequence[ObjectName], to_hash: Collection[ObjectName]
    ) -> DataFrame:
        dfs = run_concurrently(self.spark, lambda name: self.tables[name].rows, names)
        return fingerprint_tables(dict(zip(names, dfs, strict=True)), to_hash)

    def _count(self, names: Sequence[ObjectName]) -> list[tuple]:
        """Read row counts from Parquet footers. Footers with no row groups sum to null, which is reported as 0."""
        counts_df = read_footer_row_counts(
            self.spark, [self._stored[name] for name in names]
        )
        return [
            (*names[index], row_count or 0, None)
            for index, row_count in counts_df.collect()
        ]


def _to_source_tables(tables: Tables) -> dict[ObjectName, SourceTable]:
    """Return fresh ``SourceTable`` instances. A loaded DataFrame caches its file listing and would miss new files."""
    return {
        name: SourceTable.of(table) if isinstance(table, DataFrame) else replace(table)
        for name, table in tables.items()
    }
