"""Parquet tables with atomic batch commits."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from snapledger.errors import ConcurrentWrite
from snapledger.functions.sql import quoted
from snapledger.operators.skew import max_by_key
from snapledger.session import is_small, create_small_df
from snapledger.storage.files import FileSystem, Remover

MOST_UNMERGED_BATCHES = 8


class Batch(NamedTuple):
    """A single write, identified by its sequence number, its kind and a token unique to the attempt."""

    number: int
    kind: str
    token: str

    @property
    def name(self) -> str:
        return f"{self.number:015d}-{self.kind}-{self.token}"

    @classmethod
    def parse(cls, name: str) -> "Batch":
        number, kind, token = name.rsplit("-", 2)
        return cls(int(number), kind, token)


class BatchTable:
    """An append-only table.

    Spark writes each batch to a new directory under ``data``. A small marker directory referencing the batch is then
    renamed to the next free position under ``commits``, which makes it visible. Readers never see partial writes.
    On file systems with atomic directory renames, such as HDFS and local disks, only one of two concurrent writers
    can commit at a given position.

    Args:
        options: Options passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._options = options or {}
        self.files = FileSystem(spark, root)
        self.root = self.files.root
        self._known_length = 0

    def length(self) -> int:
        """Return the commit count. Positions are contiguous, so exponential search avoids a directory listing."""
        length, step = self._known_length, 1
        while step:
            if self.files.exists(self._marker(length + step)):
                length, step = length + step, 2 * step
            else:
                step //= 2
        self._known_length = length
        return length

    def at(self, position: int) -> Batch:
        """Return the batch at a 1-based commit position."""
        return self._marked(f"{position:012d}")[0]

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        return self._marked("[0-9]*")

    def newest_first(self) -> Iterator[Batch]:
        """Iterate lazily over the committed batches, newest first."""
        return map(self.at, range(self.length(), 0, -1))

    def last(self) -> Batch | None:
        return next(self.newest_first(), None)

    def folder(self, batch: Batch) -> str:
        return f"{self.root}/data/{batch.name}"

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read ``batches``, defaulting to all committed batches. Later commits do not affect the result."""
        paths = [
            self.folder(batch)
            for batch in (self.batches() if batches is None else batches)
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def note(self, batch: Batch) -> str:
        """Read the note that was staged with a batch."""
        return self.files.read_text(f"{self.folder(batch)}/_note")

    def stage(
        self, df: DataFrame, batch_id: int, kind: str = "rows", note: str | None = None
    ) -> Batch:
        """Write an uncommitted batch, with an optional short ``note`` that is committed along with it."""
        batch = Batch(batch_id, kind, uuid4().hex[:12])
        df.write.options(**self._options).parquet(self.folder(batch))
        if note is not None:
            self.files.write_text(f"{self.folder(batch)}/_note", note)
        return batch

    def commit(self, batch: Batch, after: Batch | None) -> None:
        """Make a staged batch visible, provided that ``after`` is still the table's last batch."""
        length = self.length()
        if after == (self.at(length) if length else None) and (
            after is None or batch.number > after.number
        ):
            temp_marker = f"{self.root}/commits/_{batch.token}"
            self.files.write_text(f"{temp_marker}/{batch.name}", batch.name)
            # If another writer commits first, the rename nests our marker inside theirs, where readers ignore it.
            self.files.rename(temp_marker, self._marker(length + 1))
            if self.at(length + 1) == batch:
                return
        raise ConcurrentWrite(
            f"{self.root} has moved on; batch {batch.number} was not committed"
        )

    def append(
        self, df: DataFrame, batch_id: int, kind: str = "rows", note: str | None = None
    ) -> Batch:
        """Stage and commit a batch in one step."""
        last_batch = self.last()
        batch = self.stage(df, batch_id, kind, note)
        self.commit(batch, last_batch)
        return batch

    def has_reached(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` or a later batch is already committed, as when a stream replays a batch."""
        last_batch = self.last()
        return last_batch is not None and last_batch.number >= batch_id

    def abandoned(self) -> list[str]:
        """Return the paths of staged batches that were superseded and can no longer be committed."""
        committed = self.batches()
        staged = set(
            map(Batch.parse, self.files.names(f"{self.root}/data"))
        ).difference(committed)
        return [
            self.folder(batch)
            for batch in sorted(staged)
            if committed and batch.number <= committed[-1].number
        ]

    def retire(self, remove: Remover | None, keep: int) -> None:
        """Call ``remove`` on the data of all but the latest ``keep`` batches. Only safe if it is never read again."""
        if remove is not None:
            expired_paths = map(self.folder, islice(self.newest_first(), keep, None))
            for path in reversed(list(takewhile(self.files.exists, expired_paths))):
                remove(path)

    def as_sql(self) -> str:
        """Return a SQL query over the committed rows that also picks up future commits."""
        data_glob = quoted(f"{self.root}/data/*")
        marker_glob = quoted(f"{self.root}/commits/[0-9]*/[0-9]*")
        is_committed = f"split_part(_metadata.file_path, '/', -2) IN (SELECT value FROM text.{marker_glob})"
        return f"SELECT * FROM parquet.{data_glob} WHERE {is_committed}"

    def _marker(self, position: int) -> str:
        return f"{self.root}/commits/{position:012d}"

    def _marked(self, position_glob: str) -> list[Batch]:
        paths = self.files.matching(f"{self.root}/commits", f"{position_glob}/[0-9]*")
        return [Batch.parse(path.rpartition("/")[2]) for path in paths]


class KeyedTable:
    """A table with one row per key, maintained by streaming upserts.

    Small tables use copy-on-write: every upsert rewrites the full table. Large tables use merge-on-read: an upsert
    writes only its input rows and readers select the latest row per key. Merging every few batches limits the number
    of files that readers open.

    Args:
        deleted: SQL predicate that marks an upserted row as a deletion of its key.
        remove: Callback that deletes batches superseded by a merge. Without it, they stay on disk but are not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        deleted: str = "false",
        remove: Remover | None = None,
    ):
        self._table = BatchTable(spark, root, f"{schema}, upserted_in bigint")
        self._keys = keys
        self._deleted = deleted
        self._remove = remove

    def read(self) -> DataFrame:
        active_batches = self._current()
        stored_df = self._table.read(active_batches)
        return (self._merged(stored_df) if len(active_batches) > 1 else stored_df).drop(
            "upserted_in"
        )

    def has_reached(self, batch_id: int) -> bool:
        return self._table.has_reached(batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key. Idempotent per ``batch_id``, for use in ``foreachBatch``."""
        if self.has_reached(batch_id):
            # A replayed batch is not written again, but must be evaluated for the streaming state to advance.
            df.write.format("noop").mode("append").save()
            return
        changes_df = df.selectExpr("*", f"{batch_id:d}L AS upserted_in")
        active_batches = self._current()
        stored_df = self._table.read(active_batches)
        if not active_batches:
            self._table.append(
                changes_df.filter(f"NOT ({self._deleted})"), batch_id, "full"
            )
        elif len(active_batches) < MOST_UNMERGED_BATCHES and not is_small(stored_df):
            self._table.append(changes_df, batch_id, "changes")
        else:
            self._table.append(
                self._merged(stored_df.unionByName(changes_df)), batch_id, "full"
            )
            # Retain the just-merged batches until the next merge, since a reader may still have them open.
            self._table.retire(self._remove, keep=len(active_batches) + 1)

    def _current(self) -> list[Batch]:
        batches = []
        for batch in self._table.newest_first():
            batches.insert(0, batch)
            if batch.kind == "full":
                break
        return batches

    def _merged(self, df: DataFrame) -> DataFrame:
        return max_by_key(df, self._keys, ["upserted_in"], df.columns).filter(
            f"NOT ({self._deleted})"
        )
