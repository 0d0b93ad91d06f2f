"""Test the mechanisms that limit Python worker memory usage."""

import platform
import re
import time
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from snapledger.llm import runtime
from snapledger.llm.arrays import flatten_bytes
from snapledger.llm.queries import WORD_BPE, tokenizer_path
from snapledger.llm.runtime import (
    BATCH_BYTES,
    ROW_BYTES,
    SLICE_BYTES,
    prepare_workers,
    iter_slices,
)
from snapledger.llm.tokenizing import TokenizerFile, encode_with_eos, text_encoder

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"


def resident_bytes() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        << 10
    )


@pytest.mark.parametrize("sizes", [[], [0] * 100, [10, 50_000, 3, 4000, 4000, 4000, 0]])
def test_slices_preserve_values_and_respect_size_limit(sizes):
    values = [bytes([i]) * size for i, size in enumerate(sizes)]
    chunks = list(iter_slices(pa.array(values, pa.large_binary()), limit=5000))
    assert [value for chunk in chunks for value in chunk.to_pylist()] == values
    assert b"".join(flatten_bytes(chunk)[0].tobytes() for chunk in chunks) == b"".join(
        values
    )
    assert all(
        sum(len(value) + ROW_BYTES for value in chunk.to_pylist()[:-1]) <= 5000
        for chunk in chunks
    )


def test_sets_arrow_batch_limit_unless_already_configured(spark, configure):
    prepare_workers(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == str(BATCH_BYTES)
    configure({ARROW_BATCH_BYTES_KEY: "1m"})
    prepare_workers(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1m"


def test_worker_receives_all_rows_in_batches_within_slice_limit(spark):
    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)], "size": [batch.nbytes]})

    prepare_workers(spark)
    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "rpad(id, 4000, 'x') AS text"
    )
    row_count, max_batch_bytes = (
        texts_df.mapInArrow(measure_batches, "texts long, size long")
        .selectExpr("sum(texts)", "max(size)")
        .first()
    )
    assert row_count == 3000 and max_batch_bytes <= SLICE_BYTES


@pytest.mark.parametrize(
    ("folder", "own", "expected"),
    [
        ("/shared", {}, "false"),
        ("file:///shared", {}, "false"),
        ("s3a://bucket/shared", {}, None),
        ("/shared", {VECTORED_IO_KEY: "true"}, "true"),
        ("/shared", {f"spark.hadoop.{VECTORED_IO_KEY}": "true"}, None),
    ],
)
def test_disables_vectored_io_on_mounted_paths_unless_configured(
    spark, configure, monkeypatch, folder, own, expected
):
    monkeypatch.setattr(runtime, "shared_folder", lambda _: folder)
    # Set the key through the fixture first so that teardown restores any value left by earlier tests.
    configure({VECTORED_IO_KEY: "true"})
    spark.conf.unset(VECTORED_IO_KEY)
    configure(own)
    prepare_workers(spark)
    assert spark.conf.get(VECTORED_IO_KEY, None) == expected


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only the GNU C library can be trimmed"
)
def test_releases_freed_memory_to_os_after_slice():
    for _ in iter_slices(pa.array([b"text"])):
        arrays = [np.ones(64 << 10, np.uint8) for _ in range(1024)]
        peak_rss = resident_bytes()
        # Retain some arrays to fragment the heap so that it cannot shrink without an explicit trim.
        arrays = arrays[15::16]
    assert resident_bytes() < peak_rss - (48 << 20)


def test_encoder_is_cached_across_tasks_and_evicted_when_idle(monkeypatch):
    monkeypatch.setattr(runtime, "IDLE_SECONDS", 0.5, raising=False)
    tokenizer_file = TokenizerFile.read(tokenizer_path(WORD_BPE))
    batch = pa.record_batch({"doc_id": [1], "text": [b"a text"]})

    def iter_delayed_batches() -> Iterator[pa.RecordBatch]:
        time.sleep(2 * runtime.IDLE_SECONDS)
        yield batch

    def run_task(batches: Iterator[pa.RecordBatch]) -> list[list[int]]:
        return [ids.tolist() for _, ids in encode_with_eos(batches, tokenizer_file, 2)]

    first_result = run_task(iter([batch]))
    encoder = text_encoder(tokenizer_file)
    assert (
        run_task(iter_delayed_batches()) == first_result
        and text_encoder(tokenizer_file) is encoder
    )
    deadline = time.monotonic() + 10
    while text_encoder.cache_info().currsize and time.monotonic() < deadline:
        time.sleep(0.05)
    assert text_encoder.cache_info().currsize == 0
    assert run_task(iter([batch])) == first_result


@pytest.mark.parametrize(
    ("sizes", "lengths"),
    [([], []), ([1000] * 7, [3, 3, 1]), ([0, 10, 50_000, 10], [2, 1, 1])],
)
def test_coalesces_small_batches_in_order_up_to_size_limit(sizes, lengths):
    values = [bytes([i]) * size for i, size in enumerate(sizes)]
    chunks = list(
        runtime.iter_coalesced_slices(
            (pa.array([value]) for value in values), limit=5000
        )
    )
    assert [value for chunk in chunks for value in chunk.to_pylist()] == values
    assert list(map(len, chunks)) == lengths
