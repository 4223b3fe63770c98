"""The Zstandard seekable format: independent frames, then a skippable frame with their sizes and checksums.

Any Zstandard decoder can read these files sequentially. The seek table allows random access to individual frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from gridform.llm.arrays import counts_to_offsets

# Magic numbers and struct layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
TABLE_HEADER = struct.Struct("<II")
TABLE_ENTRY = struct.Struct("<III")
TABLE_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file's seek table or one of its frames is corrupt."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to an open file; `finish` adds the seek table."""

    def __init__(self, file: BinaryIO, level: int = 3) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Compress `content` and write it as an independent frame."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries += TABLE_ENTRY.pack(len(frame), len(content), _checksum(content))

    def finish(self) -> None:
        """Write the seek table."""
        table = self._entries + TABLE_FOOTER.pack(
            len(self._entries) // TABLE_ENTRY.size, HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._file.write(TABLE_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads only the seek table and the requested frames from an open file of `size` bytes."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file = file
        self.n_frames, flags, magic = TABLE_FOOTER.unpack(
            self._bytes(size - TABLE_FOOTER.size, size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise CorruptFileError(
                "The file does not end in a seek table with checksums"
            )
        table_end = size - TABLE_FOOTER.size
        table_start = table_end - self.n_frames * TABLE_ENTRY.size
        entries = np.frombuffer(self._bytes(table_start, table_end), "<u4").reshape(
            -1, 3
        )
        self._bounds = counts_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        if self._bounds[-1] != table_start - TABLE_HEADER.size:
            raise CorruptFileError("The seek table does not match the size of the file")

    def read(self, first: int, count: int = 1) -> list[bytes]:
        """Fetch `count` consecutive frames in a single read, decompress them and verify their checksums."""
        compressed = memoryview(
            self._bytes(self._bounds[first], self._bounds[first + count])
        )
        offsets = (
            self._bounds[first : first + count + 1] - self._bounds[first]
        ).tolist()
        decompressor = zstandard.ZstdDecompressor()
        try:
            frames = [
                decompressor.decompress(compressed[offsets[i] : offsets[i + 1]])
                for i in range(count)
            ]
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"A frame from number {first} on cannot be decompressed"
            ) from error
        if (
            list(map(_checksum, frames))
            != self._checksums[first : first + count].tolist()
        ):
            raise CorruptFileError(f"A frame from number {first} on fails its checksum")
        return frames

    def _bytes(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is too short for its seek table")
        self._file.seek(int(start))
        return self._file.read(int(end - start))
