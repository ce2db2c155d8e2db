"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table stores frame sizes in a skippable frame, so any Zstandard decoder can read the file as a
plain stream.
"""

import struct
from itertools import accumulate
from os import SEEK_END
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. No record spans two frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        if self._pending and len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self._pending = bytearray()


class SeekableReader:
    """Reads individual frames from a file finalized by `SeekableWriter`."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(-struct.calcsize(_FOOTER), SEEK_END)
        num_frames, descriptor, magic = struct.unpack(_FOOTER, stream.read())
        if (descriptor, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end with a seek table")
        table_size = num_frames * struct.calcsize(_ENTRY)
        entries = struct.iter_unpack(
            _ENTRY, self._read(footer_offset - table_size, table_size)
        )
        self._starts = [0, *accumulate(size for size, _ in entries)]

    def frame(self, index: int) -> bytes:
        """Return one decompressed frame, verified against its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
