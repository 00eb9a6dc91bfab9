"""Decode HTTP response bodies to text, handling chunked transfer encoding, compression and charsets."""

import codecs
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import zstandard

_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]{1,15})(?:;[^\n]*)?\r?\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Number of leading bytes that browsers scan for a charset declaration.
_SNIFFED_BYTES = 1024
_PART_BYTES = 2**20
# Supersets that browsers substitute for these charsets, keyed by Python codec name.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}


def dechunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Crawlers often dechunk the body but leave the header in place."""
    chunks, offset = [], 0
    while (header := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
        size := int(header[1], 16)
    ):
        chunks.append(body[header.end() : header.end() + size])
        offset = header.end() + size
    return b"".join(chunks) if chunks or header else body


def _decompress_zlib(window: int, payload: bytes) -> Iterator[bytes]:
    stream = zlib.decompressobj(window)
    while not stream.eof and (part := stream.decompress(payload, _PART_BYTES)):
        payload = stream.unconsumed_tail
        yield part


def _decompress_zstandard(payload: bytes) -> Iterator[bytes]:
    stream = zstandard.ZstdDecompressor().stream_reader(
        payload, read_across_frames=True
    )
    return iter(partial(stream.read, _PART_BYTES), b"")


# Whether it declares gzip or deflate, a server may send a gzip header, a zlib header or raw deflate data.
_ZLIB_DECOMPRESSORS = partial(_decompress_zlib, 32 + zlib.MAX_WBITS), partial(
    _decompress_zlib, -zlib.MAX_WBITS
)
_DECOMPRESSORS = {
    "gzip": _ZLIB_DECOMPRESSORS,
    "x-gzip": _ZLIB_DECOMPRESSORS,
    "deflate": _ZLIB_DECOMPRESSORS,
    "zstd": (_decompress_zstandard,),
}


class PayloadTooLargeError(ValueError):
    """Raised when a decompressed payload exceeds the size limit."""


def decompress_payload(
    payload: bytes, content_encoding: str, max_bytes: int
) -> bytes | None:
    """Decompress a possibly truncated payload. Return ``None`` if the encoding is unknown or the data is corrupt.

    Large payloads are first streamed to measure their size, so one over ``max_bytes`` is never held in memory.
    """
    if content_encoding in ("", "identity"):
        return payload
    for decompress in _DECOMPRESSORS.get(content_encoding, ()):
        try:
            parts = decompress(payload)
            head, tail_size = b"".join(islice(parts, 4)), 0
            for part in parts:
                if (tail_size := tail_size + len(part)) > max_bytes:
                    break
        except (zlib.error, zstandard.ZstdError):
            continue
        if len(head) + tail_size > max_bytes:
            raise PayloadTooLargeError(f"The content has more than {max_bytes} bytes")
        return b"".join(decompress(payload)) if tail_size else head
    return None


def _iter_candidate_charsets(content: bytes, content_type: str) -> Iterator[str]:
    yield from (
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    )
    yield from _CHARSET_PATTERN.findall(content_type)
    page_charsets = _CHARSET_PATTERN.findall(content[:_SNIFFED_BYTES].decode("latin-1"))
    # If the declaration is readable as ASCII, the page cannot actually be UTF-16 or UTF-32.
    yield from (
        charset
        for charset in page_charsets
        if not charset.lower().startswith(("utf-16", "utf-32"))
    )


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the BOM, then the Content-Type header, then the in-page charset, falling back to UTF-8."""
    for charset in _iter_candidate_charsets(content, content_type):
        try:
            codec_name = codecs.lookup(charset).name
            text = content.decode(
                _CHARSET_SUPERSETS.get(codec_name, codec_name), "replace"
            )
        except (LookupError, UnicodeError):
            continue
        # Some codecs emit lone surrogates, which cannot be written as UTF-8.
        return text if codec_name == "utf-8" else text.encode(errors="replace").decode()
    return content.decode(errors="replace")
