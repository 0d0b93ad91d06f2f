"""Snapshot storage, backed by one partitioned Parquet directory per store.

A snapshot's *location* is ``stored_in=<namespace>/stored_as=<name>_<version>/stored_by=<call>``. The last level
isolates each write attempt in its own directory: data is never overwritten, and only the attempt recorded in the
object log is read. Because the levels are partition columns, a single Spark job can write or scan any number of
snapshots with the same schema and partitioning. The source's partition directories are nested under the location.
"""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched, chain, compress
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from snapledger.errors import SnapshotMissing
from snapledger.functions.hashing import (
    fingerprint,
    hash_sums,
    placeholder_hash,
    row_hash,
)
from snapledger.functions.names import NULL_PARTITION, encode_folder_name, snapshot_name
from snapledger.functions.sql import aliased_exprs, quoted, struct_sql
from snapledger.session import (
    UNION_WIDTH,
    run_concurrently,
    pages,
    create_small_df,
    union_all,
    union_group_results,
)
from snapledger.storage.files import FileSystem

LOCATION_LEVELS = ("stored_in", "stored_as", "stored_by")
LOCATION_LEVELS_SCHEMA = ", ".join(f"{level} string" for level in LOCATION_LEVELS)
MAX_CONCURRENT_LOOKUPS = 8

# The log and listing columns required to read a snapshot.
STORAGE_COLUMNS = ("location", "row_schema", "partition_columns")
STORAGE_SCHEMA = "location string, row_schema string, partition_columns array<string>"

_VALID_LOCATION_PATTERN = re.compile(
    r"stored_in=[\w.~-]+(/stored_as=[\w.~-]+(/stored_by=\d+)?)?"
)
_METRICS_SCHEMA = (
    f"{STORAGE_SCHEMA}, fingerprint bigint, row_count bigint, bytes bigint"
)
_LOCATION_EXPR = "concat('stored_in=', stored_in, '/stored_as=', stored_as, '/stored_by=', stored_by)"


class Snapshot(NamedTuple):
    """A snapshot's location, schema and partition columns, and whether it is fingerprinted."""

    location: str
    row_schema: str
    partition_columns: tuple[str, ...] = ()
    checked: bool = False

    @classmethod
    def of(cls, row: Row, checked: bool = False) -> "Snapshot":
        """Build a snapshot from a row containing ``STORAGE_COLUMNS``."""
        return cls(
            row.location, row.row_schema, tuple(row.partition_columns or ()), checked
        )

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(json.loads(self.row_schema))


def get_safe_partition_columns(
    schema: StructType, partition_by: Sequence[str]
) -> tuple[str, ...]:
    """Return the partition columns that round-trip through a path. Timestamps and floats stay in the data files."""
    data_types = {name: schema[name].dataType for name in partition_by}
    safe_types = IntegralType | BooleanType | DateType | DecimalType
    return tuple(
        name
        for name, dtype in data_types.items()
        if dtype == StringType() or isinstance(dtype, safe_types)
    )


def with_location(tasks_df: DataFrame, call_id: int) -> DataFrame:
    """Add the ``snapshot_name`` and ``location`` of each task's next version for the given call."""
    level_cols = (
        encode_folder_name("next_schema_name"),
        encode_folder_name("snapshot_name"),
        F.lit(str(call_id)),
    )
    return (
        tasks_df.withColumn("snapshot_name", snapshot_name("next_table_version"))
        .withColumns(dict(zip(LOCATION_LEVELS, level_cols, strict=True)))
        .selectExpr(*tasks_df.columns, "snapshot_name", f"{_LOCATION_EXPR} AS location")
    )


def location_for_call(call_id: int) -> Column:
    """Return ``location`` with its ``stored_by`` value replaced by ``call_id``."""
    return F.concat(
        F.substring_index("location", "/", 2), F.lit(f"/stored_by={call_id}")
    )


def parse_location(location: str) -> list[str]:
    """Extract the ``LOCATION_LEVELS`` partition values from a location."""
    return [segment.partition("=")[2] for segment in location.split("/")]


def namespace_of(location: str) -> str:
    """Return a snapshot's namespace directory."""
    return location.split("/")[0]


def version_of(location: str) -> str:
    """Return the version directory, which contains all write attempts for a snapshot."""
    return location.rsplit("/", 1)[0]


def aggregate_by_location(scan_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate a scan to one row per non-empty ``location``."""
    return (
        scan_df.groupBy(*LOCATION_LEVELS)
        .agg(*aggregates)
        .selectExpr(f"{_LOCATION_EXPR} AS location", "*")
        .drop(*LOCATION_LEVELS)
    )


class SnapshotFolder:
    """Reads and writes the snapshots of the store at ``store_root``."""

    def __init__(self, spark: SparkSession, store_root: str):
        self.spark = spark
        self.files = FileSystem(spark, f"{store_root}/snapshots")
        # Jobs appending to the same path share a staging directory, so appends must be serialized.
        self._appending = Lock()

    def path(self, location: str) -> str:
        """Resolve a location or its prefix to a full path. Validation prevents path traversal via a tampered log."""
        if not _VALID_LOCATION_PATTERN.fullmatch(location):
            raise ValueError(f"{location!r} is not the location of a snapshot")
        return f"{self.files.root}/{location}"

    def inventory(self) -> DataFrame:
        """List every ``location`` containing files, logged or not, with its total ``bytes``. No files are opened."""
        if not self.files.exists(self.files.root):
            return create_small_df(self.spark, [], "location string, bytes bigint")
        files_df = self.spark.read.load(
            self.files.root, "binaryFile", recursiveFileLookup=True
        )
        location_expr = (
            "regexp_extract(path, '(?s).*/snapshots/((?:[^/]*/){0,2}[^/]*)', 1)"
        )
        return files_df.groupBy(*aliased_exprs(location=location_expr)).agg(
            *aliased_exprs(bytes="sum(length)")
        )

    def require(self, snapshots_df: DataFrame) -> None:
        """Raise ``SnapshotMissing`` if any ``location`` in ``snapshots_df`` does not exist."""
        for missing in self.missing(snapshots_df):
            raise SnapshotMissing(f"{self.path(missing[0])} is missing")

    def missing(self, snapshots_df: DataFrame) -> Iterator[list[str]]:
        """Yield the locations in ``snapshots_df`` that do not exist, one page at a time."""
        for page in pages(snapshots_df.select("location")):
            locations = {snapshot.location for snapshot in page}
            if missing := locations - self.present(locations):
                yield sorted(missing)

    def present(self, locations: Iterable[str]) -> set[str]:
        """Return the given locations or location prefixes that exist, checking them concurrently."""
        unique_locations = list(set(locations))
        with ThreadPoolExecutor(MAX_CONCURRENT_LOOKUPS) as pool:
            return set(
                compress(
                    unique_locations,
                    pool.map(self.files.exists, map(self.path, unique_locations)),
                )
            )

    def write(
        self, df: DataFrame, location: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one snapshot without a shuffle. Fails if the location already exists."""
        _validate_partition_values(df, partition_by).write.parquet(
            self.path(location), partitionBy=list(partition_by)
        )
        if partition_by and not self.files.has_match(self.path(location), "*=*"):
            self._write_empty(df, location, partition_by)

    def write_many(
        self,
        df: DataFrame,
        locations: Collection[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write snapshots that share a schema and partitioning in one job, routing each ``row`` by ``LOCATION_LEVELS``.

        Each task writes one file per snapshot in its input, so rows should already be grouped by snapshot. Any
        ``locations`` that receive no rows are written as empty snapshots.
        """
        data_df = df.select("row.*")
        if len(locations) == 1:
            self.write(data_df, *locations, partition_by)
            return
        if _uses_level_names(data_df.schema):
            raise ValueError(
                f"snapshots that are written together cannot have columns named {', '.join(LOCATION_LEVELS)}"
            )
        output_df = _validate_partition_values(
            df.select("row.*", *LOCATION_LEVELS), partition_by
        )
        with self._appending:
            output_df.write.parquet(
                self.files.root, "append", [*LOCATION_LEVELS, *partition_by]
            )
        unwritten = sorted(set(locations) - self.present(locations))
        if unwritten:
            self._write_empty(data_df, unwritten[0], partition_by)
            with ThreadPoolExecutor(MAX_CONCURRENT_LOOKUPS) as pool:
                list(
                    pool.map(
                        partial(self.files.copy, self.path(unwritten[0])),
                        map(self.path, unwritten[1:]),
                    )
                )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read one snapshot with its original schema. Supports partition pruning."""
        df = self.spark.read.schema(snapshot.columns).parquet(
            self.path(snapshot.location)
        )
        return (
            df.select(*map(quoted, snapshot.columns.names))
            if snapshot.partition_columns
            else df
        )

    def scans(
        self, snapshots: Iterable[Snapshot]
    ) -> Iterator[tuple[Sequence[Snapshot], DataFrame]]:
        """Yield each group of compatible snapshots with a single scan of its rows. Fails on a missing snapshot.

        A scan has the ``LOCATION_LEVELS`` columns, ``row`` (a struct of the stored values) and ``file_bytes``,
        which is the file size on the first row of each file and 0 otherwise.
        """
        return ((group, self._scan(group)) for group in _by_shape(snapshots))

    def measure(self, snapshots: Iterable[Snapshot]) -> DataFrame:
        """Re-read snapshots to compute the row count, size and (if ``checked``) fingerprint per ``location``."""
        batches = list(batched(_by_shape(snapshots), UNION_WIDTH))
        return (
            union_group_results(self.spark, self._measure, batches)
            if batches
            else create_small_df(self.spark, [], _METRICS_SCHEMA)
        )

    def _write_empty(
        self, template_df: DataFrame, location: str, partition_by: Sequence[str]
    ) -> None:
        """Write an empty Parquet file at the same partition depth as a non-empty snapshot."""
        keys = (
            re.sub(
                r"(?a)[^\w\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", key
            )
            for key in partition_by
        )
        partition_path = "/".join(
            [self.path(location), *(f"{key}={NULL_PARTITION}" for key in keys)]
        )
        template_df.drop(*partition_by).limit(0).write.parquet(partition_path)

    def _scan(self, group: Sequence[Snapshot]) -> DataFrame:
        row_schema = group[0].columns
        if _uses_level_names(row_schema):
            df = self.read(group[0])
            level_cols = [
                F.lit(value).alias(level)
                for level, value in zip(
                    LOCATION_LEVELS, parse_location(group[0].location)
                )
            ]
        else:
            scan_schema = StructType(
                [
                    *row_schema,
                    *(StructField(level, StringType()) for level in LOCATION_LEVELS),
                ]
            )
            reader = self.spark.read.schema(scan_schema).option(
                "basePath", self.files.root
            )
            df = reader.parquet(*(self.path(snapshot.location) for snapshot in group))
            level_cols = LOCATION_LEVELS
        return df.select(
            *level_cols,
            *aliased_exprs(row=struct_sql(row_schema.names)),
            df.metadataColumn("_metadata").alias("file"),
        ).selectExpr(
            *LOCATION_LEVELS,
            "row",
            "if(file.row_index = 0, file.file_size, 0) AS file_bytes",
        )

    def _measure(self, groups: Sequence[Sequence[Snapshot]]) -> DataFrame:
        def hash_rows(group: Sequence[Snapshot]) -> DataFrame:
            hash_col = (
                row_hash(group[0].columns, "row")
                if group[0].checked
                else placeholder_hash()
            )
            return self._scan(group).select(
                *LOCATION_LEVELS, "file_bytes", hash_col.alias("row_hash")
            )

        hashed_df = union_all(run_concurrently(self.spark, hash_rows, groups))
        totals_df = aggregate_by_location(
            hashed_df, *hash_sums(), *aliased_exprs(bytes="sum(file_bytes)")
        )
        snapshots_df = create_small_df(
            self.spark, list(chain(*groups)), f"{STORAGE_SCHEMA}, checked boolean"
        )
        return snapshots_df.join(totals_df, "location", "left").select(
            *STORAGE_COLUMNS,
            F.when(F.col("checked"), fingerprint(F.col("row_schema"))).alias(
                "fingerprint"
            ),
            *aliased_exprs(
                row_count="coalesce(row_count, 0)", bytes="coalesce(bytes, 0)"
            ),
        )


def _by_shape(snapshots: Iterable[Snapshot]) -> Iterator[Sequence[Snapshot]]:
    """Group snapshots that can share a scan by schema, partition columns and ``checked`` flag."""
    groups: dict[tuple, list[Snapshot]] = defaultdict(list)
    for snapshot in snapshots:
        groups[
            snapshot.row_schema, snapshot.partition_columns, snapshot.checked
        ].append(snapshot)
    for group in groups.values():
        yield from batched(
            group, 1 if _uses_level_names(group[0].columns) else len(group)
        )


def _uses_level_names(schema: StructType) -> bool:
    return any(name.lower() in LOCATION_LEVELS for name in schema.names)


def _validate_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``rows``, made to fail on the two texts that a partition's folder would turn into null."""
    validated_cols = {
        name: F.when(
            F.col(quoted(name)).isin("", NULL_PARTITION),
            F.raise_error(
                f"the partition column {name} holds a text that its folder would turn into null"
            ),
        ).otherwise(F.col(quoted(name)))
        for name in partition_by
        if df.schema[name].dataType == StringType()
    }
    return df.withColumns(validated_cols) if validated_cols else df
