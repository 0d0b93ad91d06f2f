"""Test seekable token files: format, random access, corruption detection and task retries."""

import io
from itertools import accumulate
from random import Random

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext

from snapledger.llm import token_files
from snapledger.llm.queries import BYTE_BPE, tokenizer_path
from snapledger.llm.seekable import CorruptFile, FrameReader, FrameWriter
from snapledger.llm.token_files import read_token_files, write_token_files
from snapledger.session import create_small_df
from tests.builders import local_path
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokenizing import reference_token_ids

RECORDS = [b"first record", b"", Random(0).randbytes(3000), b"last" * 500]


def serialize_records() -> bytes:
    writer = FrameWriter(sink := io.BytesIO())
    for record in RECORDS:
        writer.add(record)
    writer.finish(b"a note")
    return sink.getvalue()


def stored(tokens_df) -> list[tuple]:
    token_rows = rows(tokens_df, "start", "doc_id", "n_tokens", "ids")
    return [
        (start, doc_id, n_tokens, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, n_tokens, ids in token_rows
    ]


def test_file_is_valid_zstandard_with_seekable_format_footer():
    content = serialize_records()
    assert zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    ).read() == b"".join(RECORDS)
    assert content.endswith(bytes.fromhex("05000000 80 b1ea928f"))
    reader = FrameReader(io.BytesIO(content))
    assert [reader.record(index) for index in (3, 2, 1, 0)] == RECORDS[::-1]
    assert reader.note() == b"a note"


def test_corruption_is_detected_and_isolated_to_affected_frame():
    # Simulate corruption in the first record and the note.
    reader = FrameReader(
        io.BytesIO(
            serialize_records()
            .replace(b"first", b"worst")
            .replace(b"a note", b"a vote")
        )
    )
    assert reader.record(3) == RECORDS[3]
    with pytest.raises(CorruptFile, match="frame 0 fails its checksum"):
        reader.record(0)
    with pytest.raises(CorruptFile, match="note"):
        reader.note()
    for truncated in (serialize_records()[:-1], serialize_records()[1:], b""):
        with pytest.raises(CorruptFile):
            FrameReader(io.BytesIO(truncated))


def test_edge_case_and_long_documents_round_trip_in_order_and_by_id(
    spark, workspace, many_slices
):
    rng = Random(4)
    output_dir = workspace.path("100% tokens")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *(generate_text(rng, 40) for _ in range(200)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts[::-1], range(len(texts) - 1, -1, -1))
    ).repartition(3)
    write_token_files(
        docs_df, output_dir, tokenizer_path(BYTE_BPE), end_id=0, shard_bytes=5000
    )

    encoded = [[*reference_token_ids(BYTE_BPE, text), 0] for text in texts]
    offsets = list(accumulate(map(len, encoded), initial=0))
    expected = [
        (offsets[doc_id], doc_id, len(ids), ids) for doc_id, ids in enumerate(encoded)
    ]
    assert stored(read_token_files(spark, output_dir)) == expected
    shards = sorted(local_path(output_dir).glob("shards/*.zst"))
    assert len(shards) > 16

    for unused_shard in shards[1:-1]:
        unused_shard.write_bytes(b"")
    lookup_ids_df = create_small_df(
        spark, [(0,), (0,), (len(texts) - 1,), (-1,), (None,)], "doc_id long"
    )
    assert stored(read_token_files(spark, output_dir, lookup_ids_df)) == [
        expected[0],
        expected[-1],
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer_path(BYTE_BPE), end_id=0)


def test_handles_null_doc_ids_duplicate_rows_large_token_ids_and_empty_tables(
    spark, workspace
):
    path = tokenizer_path(BYTE_BPE)
    large_eos_id = 70_000
    write_token_files(
        documents(spark, ["a", "a", "b"], [5, 5, None]),
        workspace.path("odd"),
        path,
        large_eos_id,
    )
    assert stored(read_token_files(spark, workspace.path("odd"))) == [
        (0, None, 2, [65, large_eos_id]),
        (2, 5, 2, [64, large_eos_id]),
        (4, 5, 2, [64, large_eos_id]),
    ]
    write_token_files(documents(spark, []), workspace.path("empty"), path, 0)
    assert stored(read_token_files(spark, workspace.path("empty"))) == []


def test_identical_rows_are_distributed_across_write_tasks(
    spark, workspace, many_slices
):
    docs_df = spark.range(400, numPartitions=4).selectExpr(
        "7L AS doc_id", "'a' AS text"
    )
    write_token_files(docs_df, workspace.root, tokenizer_path(BYTE_BPE), 0)
    assert len(list(local_path(workspace.root).glob("shards/*.zst"))) == 4
    assert stored(read_token_files(spark, workspace.root)) == [
        (2 * i, 7, 2, [64, 0]) for i in range(400)
    ]


def test_ignores_files_from_failed_task_attempts(spark, workspace, monkeypatch):
    def fail_on_first_attempt(*args):
        result = token_files._write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return result

    monkeypatch.setattr(token_files, "_write_shard", fail_on_first_attempt)
    write_token_files(
        documents(spark, ["a"]), workspace.root, tokenizer_path(BYTE_BPE), 0
    )
    assert len(list(local_path(workspace.root).glob("shards/*.zst"))) == 2
    assert stored(read_token_files(spark, workspace.root)) == [(0, 0, 2, [64, 0])]
