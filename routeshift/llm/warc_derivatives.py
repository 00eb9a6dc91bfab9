"""Generate WAT-style metadata and WET-style plain-text records from WARC response records."""

import json
import uuid
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from routeshift.llm.batches import Columns, batch_column, column, select_with_results
from routeshift.llm.html_text import Page, parse_page
from routeshift.llm.http_payloads import (
    PayloadTooLargeError,
    dechunk,
    decode_text,
    decompress_payload,
)
from routeshift.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    parse_record,
    read_archives,
    write_archives,
)
from routeshift.primitives.groups import summarize
from routeshift.workspace import StagedTable, stage

# Each row stores its text twice, and a Spark row must stay under 2 GiB.
_MAX_TEXT_BYTES = 2**30 - 2**24

_OUTPUT_COLUMNS = {
    "status": "string",
    "record_id": "string",
    "target_uri": "string",
    "date": "string",
    "payload_digest": "string",
    "digests_ok": "boolean",
    "title": "string",
    "text": "string",
    "metadata_id": "string",
    "conversion_id": "string",
    "text_digest": "string",
    "metadata_record": "binary",
    "conversion_record": "binary",
}


def _read_page(http: Message, payload: bytes, limit: int) -> tuple[str, Page | None]:
    content_type = http.get("Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    is_html = media_type in ("text/html", "application/xhtml+xml")
    if not is_html and media_type != "text/plain":
        return "not_text", None
    try:
        content = decompress_payload(
            payload, (http.get("Content-Encoding") or "").lower(), limit
        )
    except PayloadTooLargeError:
        return "too_large", None
    if content is None:
        return "undecodable", None
    text = decode_text(content, content_type)
    return "converted", (
        parse_page(text, xml=media_type != "text/html")
        if is_html
        else Page(None, text, [], [])
    )


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _build_metadata_json(response: Message, http: Message, page: Page | None) -> bytes:
    """Build a metadata record's JSON body. Headers are stored as lists of pairs to preserve order and duplicates."""
    metadata = {
        "WARC-Headers": response.fields,
        "HTTP-Status": http.first_line,
        "HTTP-Headers": http.fields,
        "HTML": page
        and {"Title": page.title, "Metas": page.metas, "Links": page.links},
    }
    return json.dumps(metadata).encode()


def _parse_http_response(response: Message) -> tuple[Message, bytes]:
    """Return a response record's HTTP message and payload. For other protocols, the entire block is the payload."""
    if not response.body.startswith(b"HTTP/"):
        content_type = response.get("Content-Type") or "application/octet-stream"
        return (
            Message("", [("Content-Type", content_type)], response.body),
            response.body,
        )
    http = Message.parse(response.body)
    return http, (
        dechunk(http.body)
        if "chunked" in (http.get("Transfer-Encoding") or "").lower()
        else http.body
    )


def _verify_digests(response: Message, http: Message, payload: bytes) -> bool | None:
    expected_digest = response.get("WARC-Payload-Digest")
    checks = {
        digest_matches(response.get("WARC-Block-Digest"), response.body),
        # Crawlers differ on whether the payload digest is computed before or after dechunking.
        digest_matches(expected_digest, payload)
        or digest_matches(expected_digest, http.body),
    } - {None}
    return all(checks) if checks else None


def _process_record(data: bytes | None, limit: int) -> dict:
    try:
        response = parse_record(data or b"")
    except ValueError:
        return {"status": "malformed"}
    record_id = response.get("WARC-Record-ID") or _make_record_id(digest(data))
    row = {
        "record_id": record_id,
        "target_uri": response.get("WARC-Target-URI"),
        "date": response.get("WARC-Date"),
    }
    if (response.get("WARC-Type") or "").lower() != "response":
        return row | {"status": "not_response"}
    return row | _process_response(response, record_id, limit)


def _process_response(response: Message, record_id: str, limit: int) -> dict:
    http, payload = _parse_http_response(response)
    status, page = _read_page(http, payload, limit)
    row = {
        "status": status,
        "payload_digest": response.get("WARC-Payload-Digest") or digest(payload),
        "digests_ok": _verify_digests(response, http, payload),
        "metadata_id": _make_record_id(f"{record_id}#metadata"),
        "conversion_id": page and _make_record_id(f"{record_id}#text"),
    }
    provenance = [
        *((name, response.get(name)) for name in ("WARC-Date", "WARC-Target-URI")),
        ("WARC-Refers-To", record_id),
        ("WARC-Source-Block-Digest", response.get("WARC-Block-Digest")),
        ("WARC-Source-Payload-Digest", row["payload_digest"]),
    ]

    def build_record(
        warc_type: str,
        block: bytes,
        block_digest: str,
        *extra_fields: tuple[str, str | None],
    ) -> bytes:
        id_fields = ("WARC-Type", warc_type), ("WARC-Record-ID", row[f"{warc_type}_id"])
        return format_record(
            [
                *id_fields,
                *provenance,
                ("WARC-Block-Digest", block_digest),
                *extra_fields,
            ],
            block,
        )

    metadata = _build_metadata_json(response, http, page)
    metadata_fields = ("WARC-Concurrent-To", row["conversion_id"]), (
        "Content-Type",
        "application/json",
    )
    row["metadata_record"] = build_record(
        "metadata", metadata, digest(metadata), *metadata_fields
    )
    if page:
        text = page.text.encode()
        row |= {"title": page.title, "text": text, "text_digest": digest(text)}
        text_fields = ("WARC-Truncated", response.get("WARC-Truncated")), (
            "Content-Type",
            "text/plain; charset=utf-8",
        )
        row["conversion_record"] = build_record(
            "conversion", text, row["text_digest"], *text_fields
        )
    return row


def _process_batch(limit: int, records: pa.Array) -> Columns:
    rows = [_process_record(record, limit) for record in records.to_pylist()]
    return {
        name: pa.array([row.get(name) for row in rows], dtype)
        for name, dtype in _OUTPUT_COLUMNS.items()
    }


def build_derivatives(
    records: DataFrame,
    *,
    record: str = "record",
    keep: Sequence[str] = (),
    max_inflated_bytes: int = _MAX_TEXT_BYTES,
) -> DataFrame:
    """Build the ``metadata_record`` and ``conversion_record`` for each WARC record, without a shuffle.

    Both reference the source response via ``WARC-Refers-To`` and copy its URI, date and digests. The metadata record
    stores the WARC and HTTP headers, title, meta tags and links as JSON, and references the conversion record, which
    contains the visible text. Their ids are derived from the response id, so duplicate rows and reruns produce
    byte-identical output. The remaining columns expose key fields without the need to parse these records.
    ``digests_ok`` indicates whether the response's declared digests match, and is null if it declares none.

    ``status`` is one of:

    - ``converted``: both records were created. An empty page produces empty text.
    - ``not_text``: metadata only; the payload is neither HTML nor plain text.
    - ``undecodable``: metadata only; the compression is unsupported or the compressed data is corrupt.
    - ``too_large``: metadata only; the decompressed payload exceeds ``max_inflated_bytes``. The default is the most
      that fits in a row; lower it to protect small executors from decompression bombs.
    - ``not_response``: neither record; the input is not a response record.
    - ``malformed``: neither record; the input is null, truncated or not a WARC record.
    """
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_COLUMNS.items())
    process_batch = partial(_process_batch, max_inflated_bytes)
    return select_with_results(
        records,
        keep,
        batch_column(
            records.sparkSession, process_batch, schema, column(record).cast("binary")
        ),
    )


def derive_archives(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write derived WARC files to ``metadata`` and ``conversion`` under ``out_dir`` and return counts by ``status``."""
    warc_types = ("metadata", "conversion")
    derivatives = build_derivatives(read_archives(spark, path))
    staged = StagedTable(
        derivatives.select(
            "status", *(f"{warc_type}_record" for warc_type in warc_types)
        ),
        "derivatives",
    )
    for warc_type in warc_types:
        write_archives(
            staged.rows, f"{out_dir}/{warc_type}", record=f"{warc_type}_record"
        )
    status_counts = stage(
        summarize(staged.rows, ["status"], n_records="count(*)"), "statuses"
    )
    staged.discard()
    return status_counts
