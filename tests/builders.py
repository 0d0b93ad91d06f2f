"""Test helpers for building sources and log rows and for inspecting stores."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger import PackedSource, Store
from snapledger.session import create_small_df
from snapledger.storage.database import Database
from tests.compare import rows


def january_timestamp(day: int, hour: int = 9) -> datetime:
    return datetime(2024, 1, day, hour, tzinfo=UTC)


def create_dataframe(
    spark: SparkSession, ddl: str, records: list[dict], **defaults: object
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns from ``defaults`` or else with nulls."""
    columns = StructType.fromDDL(ddl).names
    return create_small_df(
        spark,
        [[(defaults | record).get(column) for column in columns] for record in records],
        ddl,
    )


def packed(
    spark: SparkSession,
    values_by_table: dict[str, list[int]],
    altered: datetime | None = None,
    **options,
) -> PackedSource:
    """Build a ``PackedSource`` from ``{"schema.name": values}``, with one row per value."""
    table_keys = {
        qualified_name: tuple(qualified_name.split(".", 1))
        for qualified_name in values_by_table
    }
    listing = create_small_df(
        spark,
        [(*key, "BASE TABLE", altered) for key in table_keys.values()],
        "table_schema string, table_name string, table_type string, last_altered timestamp",
    )
    records = [
        (*table_keys[qualified_name], value)
        for qualified_name, values in values_by_table.items()
        for value in values
    ]
    return PackedSource(
        listing,
        create_small_df(
            spark, records, "table_schema string, table_name string, value int"
        ),
        **options,
    )


def write_files(root: Path, files: dict[str, str | bytes | dict]) -> str:
    """Write files at paths relative to ``root``. A dict of columns is written as Parquet."""
    for relative_path, content in files.items():
        (path := root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, dict):
            pq.write_table(pa.table(content), path)
        else:
            path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def read_database_contents(database: Database) -> dict[str, list[int]]:
    """Read a database's snapshots into ``{"schema.name": values}``, the inverse of :func:`packed`."""
    summary = database.summary(
        values=("sort_array(collect_list(row.value))", "array<int>")
    )
    return {
        f"{row.table_schema}.{row.table_name}": row.values or []
        for row in summary.collect()
    }


def manifest(store: Store, run_id: int) -> list[str]:
    """Return a run's manifest as strings such as ``CREATE A2``, sorted by object name."""
    entries = rows(store.manifest(run_id), "table_name", "curr_table_version", "action")
    return [f"{action} {name}{version}" for name, version, action in entries]


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def stored(store: Store) -> list[str]:
    """List every snapshot write attempt on disk as ``namespace/name``."""
    attempts = local_path(store.root).glob("snapshots/stored_in=*/*/*")
    return sorted(
        "/".join(part.split("=")[1] for part in attempt.parts[-3:-1])
        for attempt in attempts
    )


def get_file_stats(uri: str) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every path under a directory, to check that nothing was modified."""
    return {
        path: (os.stat(path).st_size, os.stat(path).st_mtime_ns)
        for path in local_path(uri).rglob("*")
    }


def get_call_statuses(calls: DataFrame) -> list[str]:
    """Return the call log as strings such as ``SYNC END``, ordered by ``log_id``."""
    return [
        f"{method} {status}"
        for _, method, status in rows(calls, "log_id", "method", "status")
    ]
