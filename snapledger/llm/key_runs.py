"""Serialisation of sorted 64-bit keys and their values into one binary *run* per shuffle destination.

Long runs are compressed individually. Runs get shorter as the number of destinations grows, down to a single key.
Short runs are sliced from one buffer of uncompressed records, so the cost per key stays bounded for any number of
destinations.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from snapledger.llm.arrays import binary_array, flatten_bytes, find_run_boundaries

RUN_COLUMNS = "run binary, compressed boolean"
# Runs are compressed if they average at least this many keys.
LONG_RUN_KEYS = 64

_NUMBER_BYTES = 8


def encode_runs(
    name: str, destinations: np.ndarray, keys: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Encode each run of consecutive equal ``destinations`` as one row.

    Keys must be ascending within each run. The result has the destination in column ``name``, plus ``RUN_COLUMNS``.
    """
    bounds = find_run_boundaries(destinations)
    n_runs = len(bounds) - 1

    def stack_slice(start: int, end: int) -> np.ndarray:
        return np.stack(
            [array[start:end] for array in (keys, *values)],
            dtype=np.uint64,
            casting="unsafe",
        )

    if compressed := len(keys) >= LONG_RUN_KEYS * n_runs:
        runs = pa.array(
            [_compress_run(stack_slice(start, end)) for start, end in pairwise(bounds)],
            pa.binary(),
        )
    else:
        offsets = pa.array(bounds * _NUMBER_BYTES * (1 + len(values)), pa.int32())
        runs = binary_array(stack_slice(0, len(keys)).T.tobytes(), offsets.to_numpy())
    return pa.record_batch(
        {
            name: destinations[bounds[:-1]],
            "run": runs,
            "compressed": np.full(n_runs, compressed),
        }
    )


def decode_runs(runs: pa.Table, values: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``runs`` into a matrix, and return it with each key's row index in ``runs``.

    The matrix has one row of keys followed by ``values`` rows of values, with its columns grouped by run.
    """
    n_fields = 1 + values
    compressed = runs["compressed"].to_numpy()
    raw_bytes, offsets = flatten_bytes(
        runs["run"].filter(~compressed).combine_chunks().cast(pa.binary())
    )
    decompressed = [
        _decompress_run(run.as_py(), n_fields) for run in runs["run"].filter(compressed)
    ]
    sizes = np.append(
        np.diff(offsets) // (_NUMBER_BYTES * n_fields),
        np.int32([run.shape[1] for run in decompressed]),
    )
    run_indices = (
        np.argsort(compressed, kind="stable")
        .astype(np.min_scalar_type(len(runs)))
        .repeat(sizes)
    )
    return (
        np.hstack([raw_bytes.view(np.uint64).reshape(-1, n_fields).T, *decompressed]),
        run_indices,
    )


def merge_runs(runs: pa.Table, values: int) -> np.ndarray:
    """Return the matrix from :func:`decode_runs`, sorted by key."""
    matrix, _ = decode_runs(runs, values)
    return matrix.take(np.argsort(matrix[0], kind="stable"), axis=1)


def _compress_run(matrix: np.ndarray) -> bytes:
    """Compress a run, delta-encoding the keys and splitting into byte planes so that leading zeros compress well."""
    matrix[0] = np.diff(matrix[0], prepend=np.uint64(0))
    return zstandard.compress(matrix.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def _decompress_run(run: bytes, n_fields: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(run), np.uint8).reshape(
        _NUMBER_BYTES, -1
    )
    matrix = byte_planes.T.copy().view(np.uint64).reshape(n_fields, -1)
    matrix[0] = np.cumsum(matrix[0])
    return matrix
