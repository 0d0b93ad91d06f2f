"""Append to a working copy of a read-only object log."""

from pyspark.sql import DataFrame

from snapledger.schemas import OBJECT_LOG_SCHEMA
from snapledger.session import run_concurrently
from snapledger.storage.files import Workspace
from snapledger.storage.tables import BatchTable


def append_to_copy(log_df: DataFrame, new_df: DataFrame, run_id: int) -> DataFrame:
    """Copy ``log_df`` to a new workspace, append ``new_df`` in one commit, and read back the appended rows."""
    spark = log_df.sparkSession
    table = BatchTable(
        spark, Workspace(spark, "object-log").path("object_log"), OBJECT_LOG_SCHEMA
    )
    base_batch, new_batch = run_concurrently(
        spark, lambda args: table.stage(*args), [(log_df, 0), (new_df, run_id)]
    )
    table.commit(base_batch, after=None)
    table.commit(new_batch, after=base_batch)
    return table.read([new_batch])
