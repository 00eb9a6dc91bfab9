"""Read and write WARC records and files (ISO 28500). DataFrames store each record as raw bytes."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from routeshift.llm.batches import LARGE_SLICE_BYTES, Columns, column, map_slices
from routeshift.llm.task_files import (
    create_file,
    prepare_output_folder,
    open_file,
    part_name,
)
from routeshift.llm.warc_ranges import (
    GZIP_MAGIC,
    SPLIT_BYTES,
    VERSION_PREFIX,
    compute_record_ranges,
    split_records,
)

BLANK_LINE = re.compile(rb"\r?\n\r?\n")

_LINE_END = re.compile(r"\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


@dataclass(frozen=True)
class Message:
    """A WARC record or its embedded HTTP message, consisting of a start line, header fields and a body."""

    first_line: str
    fields: Sequence[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse a message, unfolding headers and skipping header lines without a colon.

        The body is everything after the first blank line.
        """
        header, *body = BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = _LINE_END.split(
            _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace"))
        )
        parts = (line.partition(":") for line in lines)
        return cls(
            first_line,
            [(name.strip(), value.strip()) for name, colon, value in parts if colon],
            b"".join(body),
        )

    @cached_property
    def _by_name(self) -> dict[str, str]:
        return {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, using a case-insensitive lookup."""
        return self._by_name.get(name.lower())


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming its body to ``Content-Length``. Raises ``ValueError`` if invalid or truncated."""
    record = Message.parse(data)
    length = record.get("Content-Length") or ""
    if (
        not data.startswith(VERSION_PREFIX)
        or not length.isdecimal()
        or int(length) > len(record.body)
    ):
        raise ValueError("Not a complete WARC record")
    return Message(record.first_line, record.fields, record.body[: int(length)])


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting fields whose value is ``None`` and adding ``Content-Length``."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def digest(content: bytes) -> str:
    """Return a labelled digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Return whether a labelled base32 or hex digest matches the content, or ``None`` if it cannot be verified."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _read_range_records(uri: str, start: int, stop: int) -> Iterator[bytes | None]:
    with open_file(uri) as source:
        stream = io.BufferedReader(source.get_stream(start, stop - start), 2**20)
        if stream.peek(2).startswith(GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            yield from (record for _, record in split_records(stream))
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def _read_partition(slices: Iterator[Sequence[pa.Array]]) -> Iterator[Columns]:
    for uri, start, stop in (
        row
        for columns in slices
        for row in zip(*(values.to_pylist() for values in columns))
    ):
        records = _read_range_records(uri, start, stop)
        for first_record in records:
            batch, batch_bytes = [], 0
            for record in chain([first_record], records):
                batch.append(record)
                if (
                    batch_bytes := batch_bytes + len(record or b"")
                ) >= LARGE_SLICE_BYTES:
                    break
            yield {"file": [uri] * len(batch), "record": pa.array(batch, pa.binary())}


def read_archives(
    spark: SparkSession, path: str, *, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read plain or gzipped WARC files at a path or glob pattern into one ``(file, record)`` row per record.

    Files are streamed, and those larger than ``split_bytes`` are split across tasks without affecting the result. If
    a gzip stream is truncated or corrupt, a single null record is emitted for the unreadable remainder.
    """
    binary_files = spark.read.format("binaryFile").load(path)
    files = binary_files.selectExpr("_metadata.file_path AS file", "length AS size")
    return map_slices(
        compute_record_ranges(files, split_bytes),
        _read_partition,
        "file string, record binary",
    )


def _write_partition(
    folder: str, level: int, file_bytes: int, slices: Iterator[Sequence[pa.Array]]
) -> Iterator[Columns]:
    records = chain.from_iterable(batch.drop_null().to_pylist() for (batch,) in slices)
    for file_index, first_record in enumerate(records):
        file_name = part_name(file_index, ".warc.gz")
        n_records = 0
        n_bytes = 0
        with create_file(f"{folder}/{file_name}") as sink:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + sink.write(
                    gzip.compress(record, level, mtime=0)
                )
                if n_bytes >= file_bytes:
                    break
        yield {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}


def write_archives(
    df: DataFrame,
    folder: str,
    *,
    record: str = "record",
    level: int = 6,
    file_bytes: int = 2**30,
) -> None:
    """Write non-null records to a new or empty shared folder, one gzip member per record, without a shuffle.

    The ``_manifest`` Parquet table is written last. It lists the output files and serves as a completion marker.
    """
    write = partial(
        _write_partition,
        prepare_output_folder(df.sparkSession, folder),
        level,
        file_bytes,
    )
    manifest = map_slices(
        df.select(column(record).cast("binary")),
        write,
        "file string, n_records long, n_bytes long",
    )
    manifest.write.parquet(f"{folder}/_manifest")
