"""Backfilling a stream from a stored table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.storage.files import Workspace


class TableReplay:
    """Replays all rows of a table, unchanged, into a file stream in a few batches.

    The table is split in one distributed write, and a batch may contain any number of files.

    Args:
        order_by: A timestamp or date column to replay in ascending order, keeping equal values in the same batch.
            If omitted, rows arrive in no particular order.
    """

    def __init__(
        self,
        rows: DataFrame,
        workspace: Workspace,
        name: str,
        num_batches: int,
        order_by: str | None = None,
    ):
        self._rows = rows
        self._files = workspace
        self._waiting = workspace.path(f"{name}/waiting")
        self._inbox = workspace.path(f"{name}/inbox")
        batch_id = (
            _round_robin_batch_id(num_batches)
            if order_by is None
            else _time_range_batch_id(rows, num_batches, order_by)
        )
        rows.withColumn("instalment", batch_id).write.partitionBy("instalment").parquet(
            self._waiting
        )
        self._files.make_folder(self._inbox)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future batches."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._inbox)

    def deliver(self, batch_id: int) -> None:
        """Move a batch into the stream's input folder. Batch IDs start at 0."""
        batch_path = f"{self._waiting}/instalment={batch_id}"
        if self._files.exists(batch_path):
            self._files.rename(batch_path, f"{self._inbox}/{batch_id}")


def _round_robin_batch_id(num_batches: int) -> Column:
    return F.monotonically_increasing_id() % num_batches


def _time_range_batch_id(rows: DataFrame, num_batches: int, time_col: str) -> Column:
    epoch_seconds = F.unix_seconds(F.col(time_col).cast("timestamp"))
    min_seconds, max_seconds = rows.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is None:
        return F.lit(0)
    return F.coalesce(
        F.floor(
            (epoch_seconds - min_seconds)
            * num_batches
            / (max_seconds - min_seconds + 1)
        ),
        F.lit(0),
    )
