"""Reader and writer for the Zstandard seekable format: independent frames, then a skippable frame listing their sizes.

Any Zstandard tool can read these files sequentially. The seek table adds random access to individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts of the seek table.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
SEEK_TABLE_HEADER_FORMAT = "<II"  # magic, payload size
SEEK_TABLE_ENTRY_FORMAT = "<II"  # compressed size, decompressed size
SEEK_TABLE_FOOTER_FORMAT = "<IBI"  # frame count, flags, magic


class BundleWriter:
    """Buffers records into frames of about ``frame_bytes``. A record is never split across frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            SEEK_TABLE_FOOTER_FORMAT, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(SEEK_TABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._entries.append(
            struct.pack(SEEK_TABLE_ENTRY_FORMAT, len(compressed), len(self._frame))
        )
        self._frame = bytearray()


class BundleReader:
    """Loads a bundle's seek table and reads individual frames on demand."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - struct.calcsize(SEEK_TABLE_FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            SEEK_TABLE_FOOTER_FORMAT,
            file.read_at(file.size() - footer_offset, footer_offset),
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("The bundle does not end in a plain seek table")
        table_bytes = num_frames * struct.calcsize(SEEK_TABLE_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            SEEK_TABLE_ENTRY_FORMAT,
            file.read_at(table_bytes, footer_offset - table_bytes),
        )
        self._file = file
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
