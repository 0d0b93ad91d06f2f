"""Helpers for ragged arrays stored as flat values plus offsets, the layout Arrow uses for strings and lists."""

from array import array
from collections.abc import Buffer

import numpy as np
import pyarrow as pa


class ByteStringBuffer:
    """A growable buffer of byte strings that avoids the copy needed to append to an Arrow array."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        """Append each slice of ``values`` delimited by ``offsets`` as a byte string."""
        self._offsets.frombytes(
            (offsets[1:] * values.itemsize + len(self._data)).astype(np.int32).tobytes()
        )
        self._data += values.tobytes()

    def truncate(self, length: int) -> None:
        del self._data[self._offsets[length] :], self._offsets[length + 1 :]

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        return binary_array(self._data, self._offsets).take(indices)


def binary_array(data: Buffer, offsets: np.ndarray | array) -> pa.BinaryArray:
    """Build a zero-copy binary array from ``data`` and int32 ``offsets``. Inverse of :func:`flatten_bytes`."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def flatten_bytes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in ``texts``, and each text's start offset plus the final end offset."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array for use as a Spark array column."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
