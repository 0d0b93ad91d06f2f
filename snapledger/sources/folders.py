"""Table discovery in a source folder.

A table is a file or folder named ``<name>.<format>``, with an optional compression extension; a folder of part files or
``key=value`` partitions; or any explicitly declared path. Other top-level folders are schemas. Hidden names, ignored
names and folders without data are skipped. Anything else raises an error, as do duplicate table names.
"""

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from snapledger.errors import ObjectNotFound, UnreadableSource
from snapledger.functions.sql import aliased_exprs, in_list_sql
from snapledger.schemas import SYSTEM_SCHEMA
from snapledger.sources.base import ObjectName, DiscoveryResult
from snapledger.sources.formats import FORMAT_READ_OPTIONS, Declaration, StoredTable
from snapledger.sources.listing import FileState, path_depth, list_files
from snapledger.sources.partitions import partition_aggregates, partition_columns
from snapledger.storage.files import FileSystem

_CODEC = r"(?:\.(?:gz|bz2|deflate|snappy|lz4|zst|zstd|zlib))?"
_ENDING = rf"(?is)(?<=.){_CODEC}\.({'|'.join(FORMAT_READ_OPTIONS)}){_CODEC}$"
# Matches Spark part files, and the first output file written by DuckDB, Hive or Arrow.
_PART_FILE = r"^(part-\d|data_0\.|000000_0|[0-9a-f]{32}-0\.)"
# Hidden names, which Spark's readers skip.
_HIDDEN = re.compile(r"\..*|_[^=]*", re.DOTALL)

# A table's path relative to the source root: one segment, or two for a table in a schema folder.
PathSegments = tuple[str, ...]


@dataclass(frozen=True)
class SourceFolder:
    """A folder of source tables.

    Attributes:
        schema: The schema name for tables directly under ``root``.
        only: Restrict discovery to the tables in ``schema`` with these names.
        ignore: Glob patterns, such as ``*.md``, for non-data files and folders alongside the tables.
    """

    spark: SparkSession
    root: str
    schema: str
    only: Collection[str] | None = None
    ignore: Collection[str] = ()
    declared: Mapping[ObjectName, Declaration] = field(default_factory=dict)

    def require(self) -> None:
        """Raise ``ObjectNotFound`` unless the folder exists and has an entry for each name in ``only``."""
        fs = FileSystem(self.spark, self.root)
        if not fs.exists(fs.root):
            raise ObjectNotFound(f"no source folder {self.root}")
        if self.only and (
            missing := set(self.only).difference(
                map(_strip_extension, fs.names(fs.root))
            )
        ):
            raise ObjectNotFound(
                f"{self.root} has no table {', '.join(sorted(missing))}"
            )

    def discover(
        self, wanted: Collection[ObjectName] | None = None
    ) -> DiscoveryResult[StoredTable]:
        """Return the current tables with sizes and partition columns, listing files only for ``wanted`` tables."""
        self.require()
        if self.only is not None:
            wanted = {
                (self.schema, name)
                for name in self.only
                if wanted is None or (self.schema, name) in wanted
            }
        scan, tables = _FolderScan(self, wanted), {}
        for name, table in scan.tables():
            if tables.setdefault(name, table) is not table:
                raise UnreadableSource(
                    f"{tables[name].path} and {table.path} are both the table {'.'.join(name)}"
                )
        if missing := [
            name
            for name in self.declared
            if name not in tables and (wanted is None or name in wanted)
        ]:
            raise ObjectNotFound(
                f"{self.root} has no table {', '.join(map('.'.join, missing))}"
            )
        return DiscoveryResult(tables, scan.passed_over)


class _FolderScan:
    """A single discovery pass. Schema and table names are listed on the driver; Spark lists the files under them."""

    def __init__(self, folder: SourceFolder, wanted: Collection[ObjectName] | None):
        self.passed_over: list[str] = []
        self._folder, self._wanted = folder, wanted
        self._files = FileSystem(folder.spark, folder.root)

    def tables(self) -> Iterator[tuple[ObjectName, StoredTable]]:
        root_entries = self._entries(())
        if self._wanted is None:
            if part_names := [
                name
                for (name,) in root_entries
                if re.match(r"part-\d{5}|[^=]+=[^.]*$", name)
            ]:
                raise UnreadableSource(
                    f"{self._folder.root} holds {part_names[0]}, so it is itself a table"
                )
            entries = root_entries
        else:
            schemas = {schema for schema, _ in self._wanted}
            nested_entries = [
                entry
                for steps in root_entries
                if self._may_be_schema(steps, schemas)
                for entry in self._entries(steps)
            ]
            entries = [
                steps
                for steps in (*root_entries, *nested_entries)
                if self._name(steps) in self._wanted
            ]
        if not entries:
            return
        is_full_scan = entries is root_entries and not self.passed_over
        files_df = self._listing([()] if is_full_scan else entries)
        schemas = self._schemas(files_df, entries)
        if self._wanted is None:
            entries = [
                entry
                for steps in root_entries
                for entry in (self._entries(steps) if steps[0] in schemas else [steps])
            ]
        stats_by_entry = {
            tuple(row.entry): row
            for row in _aggregate_files_by_table(files_df, schemas).collect()
        }
        for steps in entries:
            if (len(steps) == 2 or steps[0] not in schemas) and (
                table := self._table(steps, stats_by_entry.get(steps))
            ):
                yield self._name(steps), table

    def _entries(self, parent: PathSegments) -> list[PathSegments]:
        entries = []
        ignore_patterns = (SYSTEM_SCHEMA, *self._folder.ignore)
        for name in self._files.names(self._path(parent)):
            if _HIDDEN.fullmatch(name) or any(
                fnmatchcase(name, pattern) for pattern in ignore_patterns
            ):
                self.passed_over.append(self._path((*parent, name)))
            else:
                entries.append((*parent, name))
        return entries

    def _listing(self, entries: list[PathSegments]) -> DataFrame:
        files_df = list_files(
            self._folder.spark, [self._path(steps) for steps in entries]
        )
        start_index = path_depth(self._files.root) + 1
        return files_df.selectExpr(
            "*", f"slice(split(path, '/'), {start_index}, length(path)) AS steps"
        )

    def _may_be_schema(self, steps: PathSegments, schemas: Collection[str]) -> bool:
        is_requested_schema = (
            steps[0] in schemas and self._name(steps) not in self._wanted
        )
        return (
            is_requested_schema
            and not self._is_named_table(steps)
            and self._files.is_folder(self._path(steps))
        )

    def _schemas(self, files_df: DataFrame, entries: list[PathSegments]) -> set[str]:
        """Return the schema names: top-level folders that contain data but are not tables."""
        candidates = [
            steps[0]
            for steps in entries
            if len(steps) == 1 and not self._is_named_table(steps)
        ]
        known_schemas = {steps[0] for steps in entries if len(steps) == 2}
        known_schemas |= {
            schema
            for schema, _ in self._folder.declared
            if schema != self._folder.schema
        }.intersection(candidates)
        if not candidates:
            return known_schemas
        candidate_files_df = files_df.filter(
            f"size(steps) > 1 AND {in_list_sql('steps[0]', candidates)}"
        )
        is_table = F.bool_or(_is_table_part_file(F.slice("steps", 2, 2)))
        folders_df = candidate_files_df.groupBy(*aliased_exprs(name="steps[0]")).agg(
            is_table.alias("is_table")
        )
        return known_schemas | {
            folder.name for folder in folders_df.filter("NOT is_table").collect()
        }

    def _table(self, steps: PathSegments, file_stats: Row | None) -> StoredTable | None:
        path = self._path(steps)
        declaration = self._folder.declared.get(self._name(steps), Declaration())
        extension_match = re.search(_ENDING, steps[-1])
        formats = (
            {declaration.format or extension_match[1].lower()}
            if declaration.format or extension_match
            else set()
        )
        if not formats and file_stats is None and self._files.is_folder(path):
            # Spark writes an empty JSON table as a zero-byte part file, which its file listing omits.
            formats = {
                name
                for name in FORMAT_READ_OPTIONS
                if self._files.has_match(path, f"part-[0-9]*.{name}")
            }
            if not formats:
                self.passed_over.append(path)
                return None
        if not formats and file_stats is not None and file_stats.is_folder:
            if not file_stats.has_parts and not self._is_named_table(steps):
                raise UnreadableSource(
                    f"{path} is not a table; declare it, end its name with its format, or ignore it"
                )
            formats = set(file_stats.formats) - {""}
        if len(formats) != 1:
            raise UnreadableSource(
                f"{path} is not in one known format; declare its format, or ignore it"
            )
        if file_stats is None:
            return StoredTable(path, *formats, declaration)
        return StoredTable(
            path,
            *formats,
            declaration,
            file_stats.uri,
            partition_columns(path, file_stats),
            FileState.of(file_stats),
        )

    def _is_named_table(self, steps: PathSegments) -> bool:
        return (
            bool(re.search(_ENDING, steps[-1]))
            or self._name(steps) in self._folder.declared
        )

    def _name(self, steps: PathSegments) -> ObjectName:
        return steps[0] if len(steps) == 2 else self._folder.schema, _strip_extension(
            steps[-1]
        )

    def _path(self, steps: PathSegments) -> str:
        return "/".join([self._files.root.rstrip("/"), *steps])


def _aggregate_files_by_table(
    files_df: DataFrame, schemas: Collection[str]
) -> DataFrame:
    """Aggregate the file listing by ``entry`` into the statistics used by :meth:`_FolderScan._table`."""
    depth_sql = f"if({in_list_sql('steps[0]', schemas)}, 2, 1)"
    return (
        files_df.selectExpr(
            "*",
            f"slice(steps, 1, {depth_sql}) AS entry",
            f"slice(steps, {depth_sql} + 1, size(steps)) AS below",
        )
        .groupBy("entry")
        .agg(
            *aliased_exprs(
                uri="max(substring_index(uri, '/', size(split(uri, '/')) - size(below)))"
            ),
            *aliased_exprs(is_folder="bool_or(size(below) > 0)"),
            F.bool_or(_is_table_part_file(F.col("below"))).alias("has_parts"),
            F.collect_set(
                F.lower(F.regexp_extract(F.element_at("steps", -1), _ENDING, 1))
            ).alias("formats"),
            *FileState.aggregates(),
            *partition_aggregates("slice(below, 1, greatest(size(below) - 1, 0))"),
        )
    )


def _is_table_part_file(segments: Column) -> Column:
    """Check whether a relative path is a part file or lies in a partition, which marks its base folder as a table."""
    return F.when(F.size(segments) > 1, F.get(segments, 0).contains("=")).otherwise(
        F.get(segments, 0).rlike(_PART_FILE)
    )


def _strip_extension(entry: str) -> str:
    return re.sub(_ENDING, "", entry)
