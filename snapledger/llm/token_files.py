"""Read and write a tokenized corpus as seekable Zstandard files with random access to individual documents.

A folder contains ``shards/*.zst`` and two Parquet tables: ``manifest`` lists the shards, and ``frames`` maps each
document to its location. A shard has one frame per document (see :mod:`snapledger.llm.seekable`), holding its token ids
as little-endian unsigned integers. The shard metadata is JSON with ``id_bytes`` (the integer width) and ``doc_ids``.

Executors access the folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS, S3 or GCS.
"""

import io
import json
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapledger.llm.arrays import sizes_to_offsets
from snapledger.llm.frames import column, spool, utf8
from snapledger.llm.runtime import (
    ROW_BYTES,
    SLICE_BYTES,
    resolve_file_system,
    prepare_workers,
    iter_slice_bounds,
)
from snapledger.llm.seekable import FrameReader, FrameWriter
from snapledger.llm.tokenizing import TokenizerFile, encode_with_eos
from snapledger.operators.ordered import GroupedRows, RunningAggregate
from snapledger.storage.files import FileSystem

_SHARD_COLUMNS = "task int, part int, file string, n_tokens long, doc_ids array<long>"
_DOCUMENT_COLUMNS = "doc_id long, start long, n_tokens long, ids binary"

Document = tuple[int | None, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 128 << 20,
    id_column: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each document, append ``end_id``, and write the results in ascending order of integer document id.

    Each task streams a range of ids and rolls over to a new shard after ``shard_bytes``. File names are unique per task
    attempt, and the manifest is written last and lists only committed attempts, so a lost executor leaves at most
    orphan files. Raises ``FileExistsError`` if the folder already has a manifest.

    A null or empty text encodes to just ``end_id``. Null ids sort first. Rows with duplicate ids are all written, in an
    order determined only by their texts. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    file = TokenizerFile.read(tokenizer_path)
    fs = FileSystem(spark, folder)
    root = fs.root
    id_bytes = 2 if max(file.highest_id(), end_id) < 1 << 16 else 4
    if fs.exists(f"{root}/manifest"):
        raise FileExistsError(f"{root} already holds token files")
    fs.make_folder(f"{root}/shards")
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SHARD_COLUMNS))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        documents = encode_with_eos(batches, file, end_id)
        for part, first_doc in enumerate(documents):
            name = f"{partition_id:06d}-{part:04d}-{uuid4().hex}.zst"
            doc_ids, n_tokens = _write_shard(
                f"{root}/shards/{name}",
                chain([first_doc], documents),
                id_bytes,
                shard_bytes,
            )
            yield pa.record_batch(
                [[partition_id], [part], [name], [n_tokens], [doc_ids]],
                schema=arrow_schema,
            )

    prepare_workers(spark)
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"), utf8(text).alias("text")
    )
    # The last key lets a partition boundary split a long run of duplicate rows, whose order does not matter.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    partitioned = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    shards = spool(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, _SHARD_COLUMNS
        ),
        "shards",
    )
    frames = shards.select("file", F.posexplode("doc_ids").alias("frame", "doc_id"))
    frames.write.mode("append").parquet(f"{root}/frames")
    shard_offsets = GroupedRows([]).before(
        shards.drop("doc_ids"),
        ["task", "part"],
        start=RunningAggregate("sum", "n_tokens"),
    )
    shard_offsets.selectExpr(
        "file", "coalesce(start, 0) AS start", "n_tokens"
    ).write.parquet(f"{root}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only the frames of those listed in the ``doc_id`` column of ``wanted``.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers). Null, unknown or duplicate ids in ``wanted`` add no rows. A frame checksum mismatch
    fails the job.
    """
    root = FileSystem(spark, folder).root
    shards = spark.read.schema("file string, start long").parquet(f"{root}/manifest")
    if wanted is None:
        shards = shards.withColumn("frames", F.lit(None).cast("array<int>"))
    else:
        frames = spark.read.schema("file string, frame int, doc_id long").parquet(
            f"{root}/frames"
        )
        selected_frames = frames.join(wanted.select("doc_id").distinct(), "doc_id")
        shards = shards.join(
            selected_frames.groupBy("file").agg(
                F.array_sort(F.collect_list("frame")).alias("frames")
            ),
            "file",
        )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_DOCUMENT_COLUMNS))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, frame_indices in zip(
                batch["file"], batch["start"], batch["frames"], strict=True
            ):
                yield from _read_shard(
                    f"{root}/shards/{name}",
                    start.as_py(),
                    frame_indices.as_py(),
                    arrow_schema,
                )

    prepare_workers(spark)
    # Each row represents a whole file, so the partition count must not be derived from the size of the rows.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return shards.repartition(n_partitions, "file").mapInArrow(
        read_shards, _DOCUMENT_COLUMNS
    )


def _write_shard(
    uri: str, documents: Iterator[Document], id_bytes: int, limit: int
) -> tuple[list[int | None], int]:
    """Write documents until the shard reaches its size limit, and return their ids and total token count."""
    fs, path = resolve_file_system(uri)
    doc_ids, n_tokens = [], 0
    with fs.open_output_stream(path, compression=None, buffer_size=1 << 20) as sink:
        writer = FrameWriter(sink)
        for doc_id, token_ids in documents:
            writer.add(token_ids.astype(f"<u{id_bytes}").tobytes())
            doc_ids.append(doc_id)
            n_tokens += len(token_ids)
            if max(writer.written, len(doc_ids) * ROW_BYTES) >= limit:
                break
        writer.finish(json.dumps({"id_bytes": id_bytes, "doc_ids": doc_ids}).encode())
    return doc_ids, n_tokens


def _read_shard(
    uri: str, start: int, frames: list[int] | None, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(uri)
    with fs.open_input_file(path) as source:
        reader = FrameReader(
            source if frames else io.BufferedReader(source, SLICE_BYTES)
        )
        metadata = json.loads(reader.note())
        doc_ids = pa.array(metadata["doc_ids"], pa.int64())
        stored_dtype = f"<u{metadata['id_bytes']}"
        lengths = reader.record_sizes.astype(np.int64) // metadata["id_bytes"]
        offsets = start + sizes_to_offsets(lengths)
        frame_indices = np.array(frames or range(len(lengths)))
        for batch_start, batch_end in iter_slice_bounds(4 * lengths[frame_indices]):
            indices = frame_indices[batch_start:batch_end]
            token_ids = [
                np.frombuffer(reader.record(index), stored_dtype)
                .astype("<u4")
                .tobytes()
                for index in indices
            ]
            yield pa.record_batch(
                [doc_ids.take(indices), offsets[indices], lengths[indices], token_ids],
                schema=arrow_schema,
            )
