"""Split WARC files into record-aligned byte ranges so that multiple tasks can read one large file in parallel.

Each split guesses the offset of its first record (``entry``) and follows record lengths to the first record past its
end (``exit``). The guess can be wrong because a payload may contain a nested archive. Each entry is therefore checked
against the previous exit, and mismatched splits are rescanned from there until the ranges are contiguous from offset 0.
"""

import io
import re
import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from routeshift.llm.batches import LARGE_SLICE_BYTES, Columns, map_slices
from routeshift.llm.task_files import open_file
from routeshift.primitives.groups import PRECEDING_ROWS_FRAME, over
from routeshift.workspace import stage

VERSION_PREFIX = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b"
SPLIT_BYTES = 2**27

_CONTENT_LENGTH = re.compile(rb"content-length:[ \t]*(\d{1,18})\s*", re.IGNORECASE)
_MAX_LINE_BYTES = 2**16
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Deflate's maximum compression ratio is 1,032:1, so a chunk never decompresses to more than 17 MB.
_INFLATE_CHUNK_BYTES = 2**14
_SEARCH_CHUNK_BYTES = 2**20
_SPLITS_SCHEMA = "file string, start long, stop long, entry long, exit long"


def split_records(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield ``(position, record)`` pairs, skipping bytes between records and keeping a truncated final record."""
    position = 0
    for line in iter(partial(stream.readline, _MAX_LINE_BYTES), b""):
        chunks, remaining = [line], 0
        if line.startswith(VERSION_PREFIX):
            while chunks[-1].strip():
                chunks.append(stream.readline(_MAX_LINE_BYTES))
                if length_match := _CONTENT_LENGTH.fullmatch(chunks[-1]):
                    remaining = int(length_match[1])
            # Read in bounded chunks so that a corrupt Content-Length cannot trigger a huge allocation.
            while remaining and (
                chunk := stream.read(min(remaining, LARGE_SLICE_BYTES))
            ):
                chunks.append(chunk)
                remaining -= len(chunk)
            yield position, b"".join(chunks) + (b"" if remaining else b"\r\n\r\n")
        position += sum(map(len, chunks))


class _GzipMemberReader(io.RawIOBase):
    """Decompressing reader for concatenated gzip members.

    For members starting at or after ``stop``, ``offsets`` maps the decompressed start position to the file offset.
    """

    def __init__(self, source: pa.NativeFile, stop: int) -> None:
        self.offsets: dict[int, int] = {}
        self._parts = filter(None, self._inflate(source, stop))
        self._rest = memoryview(b"")

    def _inflate(self, source: pa.NativeFile, stop: int) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        position = 0
        while data := decompressor.unused_data or source.read(_INFLATE_CHUNK_BYTES):
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                if (offset := source.tell() - len(data)) >= stop:
                    self.offsets[position] = offset
            chunk = decompressor.decompress(data)
            position += len(chunk)
            yield chunk

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._rest or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(pending))
        buffer[:size], self._rest = pending[:size], pending[size:]
        return size


def _find_marker_offsets(
    source: pa.NativeFile, marker: bytes, start: int, stop: int
) -> Iterator[int]:
    for offset in range(start, stop, _SEARCH_CHUNK_BYTES):
        data = source.read_at(
            min(_SEARCH_CHUNK_BYTES, stop - offset) + len(marker) - 1, offset
        )
        yield from (
            offset + match.start() for match in re.finditer(re.escape(marker), data)
        )


def _guess_range_start(
    source: pa.NativeFile, gzipped: bool, start: int, stop: int
) -> int:
    """Return the first offset in a split that looks like a record start, or ``stop`` if there is none."""
    if not gzipped:
        return next(
            (
                pos + 1
                for pos in _find_marker_offsets(
                    source, b"\n" + VERSION_PREFIX, start - 1, stop - 1
                )
            ),
            stop,
        )
    for pos in _find_marker_offsets(source, GZIP_MAGIC, start, stop):
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(_GZIP_WBITS)
            if (
                decompressor.decompress(
                    source.read_at(_INFLATE_CHUNK_BYTES, pos), len(VERSION_PREFIX)
                )
                == VERSION_PREFIX
            ):
                return pos
    return stop


def _find_range_end(source: pa.NativeFile, gzipped: bool, entry: int, stop: int) -> int:
    """Return the offset of the first independently readable record at or after ``stop``.

    If there is none or the data is corrupt, return the file size so that the remainder stays in one range.
    """
    source.seek(entry)
    if gzipped:
        stream = _GzipMemberReader(source, stop)
        to_file_offset = stream.offsets.get
    else:
        stream = source.get_stream(entry, source.size() - entry)
        to_file_offset = entry.__add__
    with suppress(zlib.error):
        for position, _ in split_records(
            io.BufferedReader(stream, _SEARCH_CHUNK_BYTES)
        ):
            if (offset := to_file_offset(position)) and offset >= stop:
                return offset
    return source.size()


def walk_split(
    uri: str, start: int, stop: int, entry: int | None
) -> tuple[int, int | None]:
    """Scan a split and return its ``(entry, exit)`` offsets.

    The entry is guessed if not provided. The exit is ``None`` if no record starts in the split.
    """
    with open_file(uri) as source:
        gzipped = source.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        if entry is None:
            entry = _guess_range_start(source, gzipped, start, stop)
        return entry, (
            _find_range_end(source, gzipped, entry, stop) if entry < stop else None
        )


def _scan_splits(slices: Iterator[Sequence[pa.Array]]) -> Iterator[Columns]:
    for columns in slices:
        ranges = list(map(walk_split, *(values.to_pylist() for values in columns)))
        entries, exits = (
            pa.array([pair[i] for pair in ranges], pa.int64()) for i in (0, 1)
        )
        yield dict(zip(("file", "start", "stop"), columns)) | {
            "entry": entries,
            "exit": exits,
        }


def compute_record_ranges(
    files: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return record-aligned ``[entry, exit)`` byte ranges covering each ``file`` of the given ``size``.

    Files no larger than ``split_bytes`` are not opened. A gzipped file can only be split where a record starts a gzip
    member, as every record does in the standard layout. A file compressed as a single member yields one range.
    """
    if split_bytes < 1:
        raise ValueError("A split must hold at least one byte")
    unsplit = files.filter(f"size <= {split_bytes}").selectExpr(
        "file", "0L AS entry", "size AS exit"
    )
    pending = (
        files.filter(f"size > {split_bytes}")
        .selectExpr("*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start")
        .selectExpr(
            "file",
            "start",
            f"least(start + {split_bytes}, size) AS stop",
            "if(start = 0, 0L, NULL) AS entry",
        )
    )
    if not (n_splits := pending.count()):
        return unsplit
    n_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        n_splits * split_bytes // SPLIT_BYTES,
    )
    n_partitions = min(n_partitions, n_splits)
    aligned = None
    # Window partitions stay small: one narrow row per split of a file.
    previous_exit = f"nvl(last(exit, true) {over(['file'], ['start'], PRECEDING_ROWS_FRAME)}, 0) AS reached"
    is_aligned = "least(entry, stop) = least(reached, stop)"
    while aligned is None or not pending.isEmpty():
        scanned = map_slices(
            pending.repartition(n_partitions), _scan_splits, _SPLITS_SCHEMA
        )
        splits = stage(
            scanned if aligned is None else scanned.union(aligned), "splits"
        ).selectExpr("*", previous_exit)
        aligned = splits.filter(is_aligned).drop("reached")
        pending = splits.filter(f"NOT {is_aligned}").selectExpr(
            "file", "start", "stop", "if(reached >= start, reached, NULL) AS entry"
        )
    return unsplit.union(
        aligned.filter("exit IS NOT NULL")
        .select(*unsplit.columns)
        .repartition(n_partitions)
    )
