"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct formats for the skippable frame header, per-frame entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Groups whole records into frames of about ``frame_bytes``."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._open_frame:
            self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._open_frame)))
        self._open_frame = bytearray()


class SeekableReader:
    """Provides random access to frames, reading only the seek table and the requested frame."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.size() - struct.calcsize(_FOOTER)
        footer = file.read_at(struct.calcsize(_FOOTER), footer_start)
        n_frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC or descriptor:
            raise ValueError("the file doesn't end in a plain Zstandard seek table")
        n_bytes = n_frames * struct.calcsize(_ENTRY)
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(n_bytes, footer_start - n_bytes)
        )
        self._starts = list(
            accumulate((frame_size for frame_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Decompress one frame. Corrupt data fails checksum validation and raises an error."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
