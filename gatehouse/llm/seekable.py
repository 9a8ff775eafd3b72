"""Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially. The seek table allows random access to
individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts for the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class BundleWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._open_frame, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within that frame."""
        position = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return position

    def finish(self) -> None:
        if self._open_frame:
            self._close_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._open_frame)))
        self._open_frame = bytearray()


class BundleReader:
    """Reads individual frames from a finished ``BundleWriter`` file, verifying their checksums."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file.seek(-_FOOTER_BYTES, 2)
        n_frames, descriptor, magic = struct.unpack(_FOOTER, file.read(_FOOTER_BYTES))
        if (descriptor, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the bundle does not end with a seek table")
        file.seek(-_FOOTER_BYTES - n_frames * _ENTRY_BYTES, 2)
        entries = struct.iter_unpack(_ENTRY, file.read(n_frames * _ENTRY_BYTES))
        self._starts = list(
            accumulate((frame_size for frame_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        self._file.seek(start)
        return self._decompressor.decompress(self._file.read(end - start))
