"""Utilities for running this package's Python code on executors, in slices of bounded size."""

import ctypes
import io
import math
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from threading import Timer
from urllib.parse import quote, urlparse
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.arrays import sizes_to_offsets, find_run_boundaries
from snapledger.session import shared_folder
from snapledger.storage.files import Workspace

SLICE_BYTES = 2 << 20
# A batch includes the row that exceeds its limit. Leave headroom so it still fits in one slice and a slice-sized buffer.
BATCH_BYTES = SLICE_BYTES * 3 // 4
# Fixed per-row overhead, so that a slice of empty texts is also bounded.
ROW_BYTES = 512
# Much longer than a worker's idle time between two tasks of the same stage.
IDLE_SECONDS = 3

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_VECTORED_SETTING = "parquet.hadoop.vectored.io.enabled"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_cleanup_timers: dict[Callable, Timer] = {}
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application.

    Unless already configured in the session, this also limits two kinds of off-heap buffer whose memory executors
    retain after a job. Batches sent to Python, which are copied several times per task, are capped at ``BATCH_BYTES``.
    If the shared folder is a mounted file system, Parquet vectored reads are disabled, because on such files each
    reader thread retains a buffer the size of a column chunk.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    vectored_io_conf = spark.conf.get(_VECTORED_SETTING, None) or spark.conf.get(
        f"spark.hadoop.{_VECTORED_SETTING}", None
    )
    if not vectored_io_conf and urlparse(shared_folder(spark)).scheme in ("", "file"):
        spark.conf.set(_VECTORED_SETTING, False)
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    workspace = Workspace(spark, "code")
    workspace.write_bytes(
        path := workspace.path(f"{package_dir.name}-{uuid4().hex}.zip"),
        zip_buffer.getvalue(),
    )
    context.addPyFile(path)
    _prepared_contexts.add(context)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to a PyArrow file system and path for use on executors."""
    scheme, location = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def map_slices(
    spark: SparkSession,
    work: Callable[[pa.Array], pa.Array],
    values: Column,
    returns: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``work`` as an Arrow UDF to non-null binary or array ``values``, split by :func:`iter_slices`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(work, iter_slices(batch, limit))

    prepare_workers(spark)
    return F.arrow_udf(process_batches, returns)(values)


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive, roughly equal slices of whole values, each at most ``limit`` bytes plus one value."""
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    else:
        values = values.cast(pa.binary())
        sizes = pc.binary_length(values).to_numpy()
    for start, end in iter_slice_bounds(sizes, limit):
        yield values[start:end]
        _release_unused_memory()


def iter_coalesced_slices(
    batches: Iterable[pa.Array], limit: int
) -> Iterator[pa.Array]:
    """Coalesce consecutive batches up to ``limit`` bytes, then split them with :func:`iter_slices`.

    Use this when ``limit`` is larger than the batch size.
    """
    buffered, buffered_bytes = [], 0
    for batch in batches:
        batch_bytes = batch.nbytes + ROW_BYTES * len(batch)
        if buffered and buffered_bytes + batch_bytes > limit:
            yield from iter_slices(pa.concat_arrays(buffered), limit)
            buffered, buffered_bytes = [], 0
        buffered.append(batch)
        buffered_bytes += batch_bytes
    if buffered:
        yield from iter_slices(pa.concat_arrays(buffered), limit)


def iter_slice_bounds(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` indices that :func:`iter_slices` uses for values of the given sizes."""
    offsets = sizes_to_offsets(sizes + ROW_BYTES)
    return pairwise(
        find_run_boundaries(
            offsets[:-1] * math.ceil(offsets[-1] / limit) // offsets[-1]
        )
    )


@contextmanager
def cleared_once_idle(cached: Callable) -> Iterator[None]:
    """Clear a function's ``lru_cache`` ``IDLE_SECONDS`` after this context exits, unless it is entered again first.

    Spark reuses Python workers, so data cached for one stage's tasks would otherwise hold memory in all later jobs.
    """

    def clear_cache() -> None:
        cached.cache_clear()
        _release_unused_memory()

    if cached in _cleanup_timers:
        _cleanup_timers.pop(cached).cancel()
    try:
        yield
    finally:
        timer = _cleanup_timers[cached] = Timer(IDLE_SECONDS, clear_cache)
        timer.daemon = True
        timer.start()


def _release_unused_memory() -> None:
    """Release freed memory to the OS from Arrow's pool and from the C allocator used by NumPy and the tokenizers."""
    pa.default_memory_pool().release_unused()
    # Releasing PyArrow's system pool does not trim the C allocator's heap.
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))
