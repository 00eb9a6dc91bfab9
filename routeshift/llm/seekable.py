"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

Any ``zstd`` decoder can decompress such a file sequentially. The seek table adds random access, so a reader only
decompresses the frames that contain a given byte range.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, checksum flag and binary layouts defined by the format.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a seekable file is truncated, or a frame fails decompression or checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Compresses a byte stream into frames of ``frame_bytes`` uncompressed bytes each."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending = bytearray()
        self._entries: list[tuple[int, int, int]] = []

    def write(self, content: bytes) -> None:
        self._pending += content
        while len(self._pending) >= self._frame_bytes:
            self._write_frame()

    def finish(self, metadata: bytes) -> None:
        """Flush the last frame, then write ``metadata`` in a skippable frame, followed by the seek table.

        The metadata can be read back with :meth:`SeekableReader.note`.
        """
        if self._pending:
            self._write_frame()
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._append(
            _SKIPPABLE_HEADER.pack(_NOTE_MAGIC, len(compressed)) + compressed, b""
        )
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._sink.write(
            _SKIPPABLE_HEADER.pack(_TABLE_MAGIC, len(seek_table) + len(footer))
            + seek_table
            + footer
        )

    def _write_frame(self) -> None:
        content = self._pending[: self._frame_bytes]
        del self._pending[: self._frame_bytes]
        self._append(self._compressor.compress(content), content)

    def _append(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Reads uncompressed byte ranges from a file written by :class:`SeekableWriter`."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._read_table()
        self._places, self._offsets = (
            np.concatenate(([0], np.cumsum(self._entries[field], dtype=np.int64)))
            for field in ("stored", "size")
        )
        self._latest = (-1, b"")

    def note(self) -> bytes:
        return self._decompress(len(self._entries) - 1, _SKIPPABLE_HEADER.size)

    def read(self, start: int, end: int) -> bytes:
        """Return the bytes in ``[start, end)``. Sequential reads decompress each frame at most once."""
        first_frame = np.searchsorted(self._offsets, start, side="right") - 1
        content = b"".join(
            map(self._frame, range(first_frame, np.searchsorted(self._offsets, end)))
        )
        return content[
            start - self._offsets[first_frame] : end - self._offsets[first_frame]
        ]

    def _frame(self, frame_index: int) -> bytes:
        if self._latest[0] != frame_index:
            content = self._decompress(frame_index)
            if _checksum(content) != self._entries["checksum"][frame_index]:
                raise CorruptFileError(
                    f"Frame {frame_index} does not match its checksum"
                )
            self._latest = (frame_index, content)
        return self._latest[1]

    def _decompress(self, frame_index: int, header_size: int = 0) -> bytes:
        compressed = self._bytes(
            self._places[frame_index] + header_size, self._places[frame_index + 1]
        )
        try:
            return self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed"
            ) from error

    def _bytes(self, start: int, end: int) -> bytes:
        self._source.seek(int(start))
        return self._source.read(int(end - start))

    def _read_table(self) -> np.ndarray:
        end = self._source.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = (
            _FOOTER.unpack(self._bytes(end, end + _FOOTER.size))
            if end >= 0
            else (0, 0, 0)
        )
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _FOOTER_MAGIC,
        ) or n_frames * _SEEK_ENTRY_DTYPE.itemsize > end:
            raise CorruptFileError("The file does not end in a seek table")
        return np.frombuffer(
            self._bytes(end - n_frames * _SEEK_ENTRY_DTYPE.itemsize, end),
            _SEEK_ENTRY_DTYPE,
        )
