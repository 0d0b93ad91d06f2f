"""Online, bounded-space bin packing of tokenised documents into training sequences."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain
from operator import attrgetter
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from snapledger.llm.frames import column, spool, utf8
from snapledger.llm.runtime import prepare_workers
from snapledger.llm.tokenizing import TokenizerFile, encode_with_eos

# Number of partitions whose partially filled windows are merged by one task.
MERGE_FAN_IN = 8

_PIECE_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, leftover boolean"
# Sequence id layout, from high to low bits: partition or merge group id, a flag bit set for merges, and a counter.
_COUNTER_BITS = 32
_WINDOWS_PER_BATCH = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    open_windows: int = 64,
    max_padding: float = 0.02,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append the EOS token ``end_id``, and pack into sequences of up to ``capacity`` tokens.

    Each partition is streamed through a :class:`BestFitPacker` with up to ``open_windows`` open windows. Only windows
    still open at the end of a partition are shuffled, and are merged in groups of ``MERGE_FAN_IN`` partitions. The
    unused fraction of a sequence is at most ``max_padding``, except for one sequence per merge group. With
    ``max_padding=1``, only documents longer than ``capacity`` are split. The result is backed by a table in the shared
    folder, so every read sees the same packing.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` (contiguous from 0) and ``ids`` (little-endian unsigned 32-bit
    integers). A null or empty text produces only ``end_id``. Every row is packed, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    if capacity < 1 or open_windows < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding between 0 and 1"
        )
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    slack = int(capacity * max_padding)
    texts = docs.select(column(id_column).alias("doc_id"), utf8(text).alias("text"))
    schema = StructType(
        [
            StructField("doc_id", texts.schema["doc_id"].dataType),
            *StructType.fromDDL(_PIECE_COLUMNS),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_windows, slack)
        chunks = (
            DocumentChunk(doc_id, len(token_ids), 0, token_ids)
            for doc_id, token_ids in encode_with_eos(batches, tokenizer_file, end_id)
        )
        closed_windows = (window for chunk in chunks for window in packer.place(chunk))
        return _piece_rows(
            chain(closed_windows, packer.leftovers()),
            2 * TaskContext.get().partitionId(),
            arrow_schema,
        )

    def merge_partial_windows(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        longest_first = rows.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        chunks = (
            DocumentChunk(
                row["doc_id"],
                row["doc_tokens"],
                row["start"],
                np.frombuffer(row["ids"], "<u4"),
            )
            for row in longest_first.to_pylist()
        )
        packer = BestFitPacker(capacity, MERGE_FAN_IN * open_windows, slack)
        closed_windows = (window for chunk in chunks for window in packer.place(chunk))
        return pa.Table.from_batches(
            _piece_rows(
                chain(closed_windows, packer.drain()),
                2 * key[0].as_py() + 1,
                arrow_schema,
            ),
            arrow_schema,
        )

    prepare_workers(docs.sparkSession)
    packed = spool(texts.mapInArrow(pack_partition, schema), "packing")
    merge_group_id = F.expr(
        f"shiftright(sequence_id, {_COUNTER_BITS + 1}) div {MERGE_FAN_IN}"
    )
    merged = (
        packed.where("leftover")
        .withColumn("merge", merge_group_id)
        .groupBy("merge")
        .applyInArrow(merge_partial_windows, schema)
    )
    return packed.where("NOT leftover").unionByName(merged).drop("leftover")


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    The token ids are padded to ``capacity`` with ``pad_id``, unless the token count is a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(token_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
    )


class DocumentChunk(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Self, Self]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class Window:
    """A training sequence that is being filled with chunks."""

    free: int
    pieces: list[DocumentChunk] = field(default_factory=list)
    leftover: bool = False

    def fill(self, chunk: DocumentChunk) -> DocumentChunk | None:
        """Append as much of ``chunk`` as fits, and return the remainder, if any."""
        chunk, remainder = (
            chunk.cut(self.free) if len(chunk.ids) > self.free else (chunk, None)
        )
        # Copy the ids, because a view would keep the whole batch's ids in memory while the window is open.
        self.pieces.append(chunk._replace(ids=chunk.ids.copy()))
        self.free -= len(chunk.ids)
        return remainder


class BestFitPacker:
    """Bounded-space best-fit bin packing (Csirik and Johnson, 2001).

    Each chunk goes to the open window with the tightest fit. If it fits in none and ``limit`` windows are open, the
    fullest is closed. If that window has room for more than ``slack`` tokens, the chunk is split to fill it first.
    """

    _free = attrgetter("free")

    def __init__(self, capacity: int, limit: int, slack: int):
        self._capacity = capacity
        self._limit = limit
        self._slack = slack
        self._fullest_first: list[Window] = []

    def place(self, chunk: DocumentChunk | None) -> Iterator[Window]:
        """Pack all of ``chunk``, and yield any windows closed as a result."""
        windows = self._fullest_first
        while chunk:
            best_fit_index = bisect_left(windows, len(chunk.ids), key=self._free)
            if best_fit_index < len(windows):
                window = windows.pop(best_fit_index)
            elif len(windows) < self._limit or len(chunk.ids) >= self._capacity:
                window = Window(self._capacity)
            elif (window := windows.pop(0)).free <= self._slack:
                yield window
                continue
            chunk = window.fill(chunk)
            if window.free:
                insort(windows, window, key=self._free)
            else:
                yield window

    def leftovers(self) -> Iterator[Window]:
        """Flush the open windows without repacking, flagging them for a later merge."""
        while self._fullest_first:
            window = self._fullest_first.pop()
            window.leftover = True
            yield window

    def drain(self) -> Iterator[Window]:
        """Close all windows, repacking the emptiest into the others until at most one has more than ``slack`` free."""
        windows = self._fullest_first
        while len(windows) > 1 and windows[-2].free > self._slack:
            emptiest = windows.pop()
            self._limit = len(windows)
            for chunk in emptiest.pieces:
                yield from self.place(chunk)
        while windows:
            yield windows.pop(0)


def _piece_rows(
    windows: Iterable[Window], id_prefix: int, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(
        enumerate(windows, start=id_prefix << _COUNTER_BITS), _WINDOWS_PER_BATCH
    ):
        rows = []
        for sequence_id, window in window_batch:
            offset = 0
            for doc_id, doc_tokens, start, token_ids in window.pieces:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(token_ids),
                        doc_tokens,
                        sequence_id,
                        offset,
                        token_ids.tobytes(),
                        window.leftover,
                    )
                )
                offset += len(token_ids)
        yield pa.record_batch(
            list(map(list, zip(*rows, strict=True))), schema=arrow_schema
        )
