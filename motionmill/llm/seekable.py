"""Read and write the seekable Zstandard format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers of the seek table's frame and footer, and the checksum flag.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_PAIR, _FOOTER = "<II", "<IBI"


class Frame(NamedTuple):
    """Byte offset and length of a compressed frame within its file."""

    start: int
    length: int


class FrameWriter:
    """Writes records into frames of about ``frame_bytes``. Records never span two frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending, self._entries = bytearray(), []
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_PAIR, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._entries.append(struct.pack(_PAIR, len(frame), len(self._pending)))
            self.written += len(frame)
            self._pending = bytearray()


def read_seek_table(stream: BinaryIO) -> list[Frame]:
    """Return the frames listed in the seek table at the end of the file."""
    footer_size = struct.calcsize(_FOOTER)
    stream.seek(-footer_size, 2)
    n_frames, flags, magic = struct.unpack(_FOOTER, stream.read(footer_size))
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("The file does not end in a seek table")
    entry_format = "<III" if flags & _HAS_CHECKSUMS else _PAIR
    entries_size = n_frames * struct.calcsize(entry_format)
    stream.seek(-footer_size - entries_size, 2)
    frames, start = [], 0
    for length, *_ in struct.iter_unpack(entry_format, stream.read(entries_size)):
        frames.append(Frame(start, length))
        start += length
    return frames


def read_frame(stream: BinaryIO, frame: Frame) -> bytes:
    """Decompress one frame, which also verifies its checksum."""
    stream.seek(frame.start)
    return zstandard.decompress(stream.read(frame.length))
