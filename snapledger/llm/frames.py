"""DataFrame helpers that are safe to use with arbitrary input column names."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.functions.sql import quoted, unique_column_name
from snapledger.storage.files import Workspace

_SPOOL_TABLE_NAME = "rows"
_workspaces_to_release: ContextVar[list[Workspace] | None] = ContextVar(
    "to_release", default=None
)


def spool(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the optimizer size statistics.
    """
    path = spool_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spool_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new path in the shared directory for an intermediate table."""
    workspace = Workspace(spark, purpose)
    if (workspaces := _workspaces_to_release.get()) is not None:
        workspaces.append(workspace)
    return workspace.path(_SPOOL_TABLE_NAME)


@contextmanager
def intermediates_released() -> Iterator[None]:
    """On exit, delete the intermediate tables that operators created inside the block.

    Operator results read those tables lazily, so they must be written or collected inside the block.
    """
    token = _workspaces_to_release.set(workspaces := [])
    try:
        yield
    finally:
        _workspaces_to_release.reset(token)
        for workspace in workspaces:
            workspace.remove(workspace.path(_SPOOL_TABLE_NAME))


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes for executor code, treating null as empty."""
    return text_or_empty(name).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Build an (id, text hash) document key that handles repeated or null ids. Only duplicate rows share a key."""
    return F.struct(
        column(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, overwriting any column with the same name."""
    temp_name = unique_column_name(df, "_fields")
    df = df.withColumn(temp_name, struct)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
