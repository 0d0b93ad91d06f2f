"""File listing for many tables in one Spark job. Only per-table statistics are collected, never the file list."""

from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession

from snapledger.functions.sql import aliased_exprs, in_list_sql
from snapledger.session import union_all
from snapledger.storage.files import FileSystem, escape_glob


class FileState(NamedTuple):
    """Aggregated metadata for a table's files, obtained without opening them.

    Attributes:
        altered_micros: The latest modification time, in microseconds since the Unix epoch.
        digest: Changes whenever a file is added, removed or rewritten, even if the latest modification time does not.
    """

    bytes: int | None = None
    altered_micros: int | None = None
    digest: int | None = None

    @classmethod
    def aggregates(cls) -> list[Column]:
        """Return the aggregate expressions that compute each field from :func:`list_files` output."""
        return aliased_exprs(
            bytes="sum(length)",
            altered_micros="unix_micros(max(modificationTime))",
            digest="bit_xor(xxhash64(path, length, modificationTime))",
        )

    @classmethod
    def of(cls, row: Row) -> "FileState":
        return cls(*(row[name] for name in cls._fields))


def list_files(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Recursively list the files at ``paths``, excluding hidden and empty files as Spark's readers do.

    The columns are ``path``, ``uri`` (the URI-encoded path), ``length``, ``modificationTime`` and ``content``. A file
    is opened only if its content is used.
    """
    files_df = spark.read.load(
        [escape_glob(path) for path in paths], "binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr("*", "_metadata.file_path AS uri")


def get_file_states(
    spark: SparkSession, paths: Collection[str]
) -> dict[str, FileState]:
    """Return the state of each file or folder. The paths must exist and may be nested inside one another."""
    qualified_paths = {path: FileSystem(spark, path).root for path in paths}
    paths_by_depth = defaultdict(set)
    for path in qualified_paths.values():
        paths_by_depth[path_depth(path)].add(path)
    if not paths_by_depth:
        return {}
    files_df = union_all(
        list_files(spark, paths_at_depth).selectExpr(
            "*", f"substring_index(path, '/', {depth}) AS owner"
        )
        for depth, paths_at_depth in paths_by_depth.items()
    )
    states_df = (
        files_df.filter(in_list_sql("owner", qualified_paths.values()))
        .groupBy("owner")
        .agg(*FileState.aggregates())
    )
    states = {row.owner: FileState.of(row) for row in states_df.collect()}
    return {path: states.get(qualified_paths[path], FileState()) for path in paths}


def path_depth(path: str) -> int:
    """Return the number of slash-separated segments in a path, as counted by ``substring_index``."""
    return path.rstrip("/").count("/") + 1
