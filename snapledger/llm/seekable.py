"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table and a free-form metadata note are stored in skippable frames, so any Zstandard tool decompresses a file
to the concatenation of its records.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from snapledger.llm.arrays import sizes_to_offsets

# Constants from the format specification.
SEEK_TABLE_FRAME = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
# Any other skippable frame may hold application data.
NOTE_FRAME = 0x184D2A50

_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFile(ValueError):
    """Raised when a file is truncated, is not in the seekable format, or fails a checksum."""


class FrameWriter:
    """Appends records to ``sink``, one frame per record."""

    def __init__(self, sink: BinaryIO, level: int = 3):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.written = 0

    def add(self, record: bytes) -> None:
        self._append(self._compressor.compress(record), record)

    def finish(self, note: bytes = b"") -> None:
        """Write the metadata note and the seek table."""
        self._append(
            _skippable(NOTE_FRAME, _checksum(note).to_bytes(4, "little") + note), b""
        )
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._sink.write(_skippable(SEEK_TABLE_FRAME, bytes(self._entries) + footer))

    def _append(self, frame: bytes, record: bytes) -> None:
        self._sink.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(record), _checksum(record))
        self.written += len(frame) + _ENTRY.size


class FrameReader:
    """Provides random access to the records of a finished file. Only the seek table is read on open."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        source.seek(0, 2)
        file_size = source.tell()
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(file_size - _FOOTER.size, file_size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC) or not num_frames:
            raise CorruptFile("the file does not end in a seek table")
        table_start = file_size - _FOOTER.size - num_frames * _ENTRY.size
        seek_table = np.frombuffer(
            self._read(table_start, file_size - _FOOTER.size), "<u4"
        ).reshape(num_frames, 3)
        self._offsets = sizes_to_offsets(seek_table[:, 0]).tolist()
        self._checksums = seek_table[:-1, 2]
        if self._offsets[-1] != table_start - _HEADER.size:
            raise CorruptFile("the seek table does not match the length of the file")
        self.record_sizes: np.ndarray = seek_table[:-1, 1]

    def note(self) -> bytes:
        content = self._read(self._offsets[-2] + _HEADER.size, self._offsets[-1])
        if int.from_bytes(content[:4], "little") != _checksum(content[4:]):
            raise CorruptFile("the note fails its checksum")
        return content[4:]

    def record(self, index: int) -> bytes:
        frame = self._read(self._offsets[index], self._offsets[index + 1])
        try:
            if zstandard.frame_content_size(frame) != self.record_sizes[index]:
                raise CorruptFile(
                    f"frame {index} does not have the size that the seek table gives"
                )
            record = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFile(f"frame {index} cannot be decompressed") from error
        if _checksum(record) != self._checksums[index]:
            raise CorruptFile(f"frame {index} fails its checksum")
        return record

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFile("the file is too short")
        self._source.seek(start)
        return self._source.read(end - start)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _skippable(magic: int, content: bytes) -> bytes:
    return _HEADER.pack(magic, len(content)) + content
