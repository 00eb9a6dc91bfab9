"""Tests for WARC derivative records built from handcrafted responses. All pages, URLs and corruption are synthetic."""

import base64
import gzip
import hashlib
import json
from html.parser import HTMLParser
import zlib

import pytest
import zstandard

from routeshift.llm.html_text import _BLOCK_TAGS, parse_page
from routeshift.llm.http_payloads import decode_text
from routeshift.llm.warc import parse_record, read_archives, write_archives
from routeshift.llm.warc_derivatives import build_derivatives, derive_archives
from tests.llm.support import EDGE_CASE_TEXTS, with_extra_columns

PAGE_HTML = """<!DOCTYPE html><HTML><head><meta name=author content="A &amp; B"><title> Caf&eacute;
  news </title><style>p { margin: 0 }</style><script>var end = "</p>";</script></head>
<body><!-- <p>hidden</p> --><h1>Head<b>line</b></h1><p title="a > b">1 &lt; 2 < 3<br/>See
<A HREF='/next?a=1&amp;b=2'>more</a> <a name=top>here</a><ul><li>één<li>two</ul></body></HTML>"""
EXPECTED_TEXT = "Café news\nHeadline\n1 < 2 < 3\nSee more here\néén\ntwo"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    body: bytes, *http_headers: str, kind: str = "response", name: str = "1"
) -> bytes:
    block = (
        "\r\n".join(
            ["HTTP/1.1 200 OK", *(http_headers or ["Content-Type: text/html"]), "", ""]
        ).encode()
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2024-02-29T12:00:00Z\r\n"
        "warc-target-uri: http://example.org/é\r\nX-Note: folded\r\n  over lines\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def records(spark, raw_records: list[bytes | None]):
    return spark.createDataFrame(
        list(enumerate(raw_records)), "number int, record binary"
    )


def collect_derivatives(spark, raw_records: list[bytes | None], **options) -> list:
    df = with_extra_columns(records(spark, raw_records), "status", "text")
    return sorted(build_derivatives(df, keep=["number", "status"], **options).collect())


def test_parse_page_extracts_title_visible_text_meta_tags_and_links():
    assert parse_page(PAGE_HTML) == (
        "Café news",
        EXPECTED_TEXT,
        [{"name": "author", "content": "A & B"}],
        ["/next?a=1&b=2"],
    )


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<script>", '<a b="', "<a b= "])
def test_parses_unclosed_markup_in_linear_time(opening):
    assert parse_page("kept" + opening * 200_000).text == "kept"


@pytest.mark.parametrize(
    ("markup", "as_html", "as_xml"),
    [
        ("<script src='x'/><p>body text</p>", "", "body text"),
        ("<p>a</p><svg><title/></svg><p>body text</p>", "a\nbody text", "a\nbody text"),
        (
            "<svg><title>icon</title><text><![CDATA[1 < 2]]></text></svg><![CDATA[!]]>",
            "1 < 2",
            "1 < 2!",
        ),
        (
            "<p>a  b<pre>\nif x &lt; 1:\n    <b>y</b>()<br>  z</pre> c  d",
            *["a b\nif x < 1:\n    y()\n  z\nc d"] * 2,
        ),
    ],
)
def test_self_closing_tags_foreign_content_and_preformatted_text(
    markup, as_html, as_xml
):
    assert [parse_page(markup, xml)[:2] for xml in (False, True)] == [
        (None, as_html),
        (None, as_xml),
    ]


def test_sample_page_text_matches_stdlib_html_parser(spark, data_dir):
    class ReferenceParser(HTMLParser):
        flow = ""

        def handle_starttag(self, tag: str, attrs=()) -> None:
            self.flow += "\0" * (tag in _BLOCK_TAGS or tag == "title")

        handle_endtag = handle_starttag

        def handle_data(self, data: str) -> None:
            self.flow += data * (self.cdata_elem not in ("script", "style"))

    for page in spark.read.parquet(f"{data_dir}/pages.parquet").collect():
        parser = ReferenceParser()
        parser.feed(page.html)
        parser.close()
        lines = (" ".join(line.split()) for line in parser.flow.split("\0"))
        assert parse_page(page.html).text == "\n".join(filter(None, lines))


def test_converts_highly_compressed_and_xhtml_pages(spark):
    highly_compressed = response(
        gzip.compress(b"<p>a<!" + b" " * 2**26 + b">b"), "Content-Encoding: gzip"
    )
    xhtml = response(b"<script/><p>c</p>", "Content-Type: application/xhtml+xml")
    rows = collect_derivatives(spark, [highly_compressed, xhtml])
    assert [(row.status, row.text) for row in rows] == [
        ("converted", "ab"),
        ("converted", "c"),
    ]


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    source = response(
        PAGE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
    )
    row, duplicate, other = collect_derivatives(
        spark, [source, source, response(PAGE_HTML.encode(), name="2")]
    )
    assert row[1:] == duplicate[1:]
    assert (
        len(
            {row.metadata_id, row.conversion_id, other.metadata_id, other.conversion_id}
        )
        == 4
    )
    assert (row.status, row.digests_ok, row.title, row.text) == (
        "converted",
        True,
        "Café news",
        EXPECTED_TEXT,
    )

    metadata = parse_record(row.metadata_record)
    conversion = parse_record(row.conversion_record)
    for record_type, record in (("metadata", metadata), ("conversion", conversion)):
        assert row[f"{record_type}_record"].endswith(
            b"\r\n\r\n" + record.body + b"\r\n\r\n"
        )
        assert (
            dict(record.fields).items()
            >= {
                "WARC-Type": record_type,
                "WARC-Record-ID": row[f"{record_type}_id"],
                "WARC-Refers-To": "<urn:test:1>",
                "WARC-Target-URI": "http://example.org/é",
                "WARC-Date": "2024-02-29T12:00:00Z",
                "WARC-Block-Digest": sha1(record.body),
                "WARC-Source-Block-Digest": sha1(parse_record(source).body),
                "WARC-Source-Payload-Digest": sha1(PAGE_HTML.encode()),
            }.items()
        )
    assert metadata.get("WARC-Concurrent-To") == row.conversion_id
    assert conversion.body.decode() == EXPECTED_TEXT
    metadata_json = json.loads(metadata.body)
    assert metadata_json["WARC-Headers"] == [
        list(field) for field in parse_record(source).fields
    ]
    assert ["X-Note", "folded over lines"] in metadata_json["WARC-Headers"]
    assert metadata_json["HTTP-Headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2"],
    ]


def test_decodes_http_encodings_and_charsets(spark):
    compressed = gzip.compress("<p>été</p>".encode())
    chunked = (
        b"5;ext=1\r\n"
        + compressed[:5]
        + b"\r\n%x\r\n" % (len(compressed) - 5)
        + compressed[5:]
        + b"\r\n0\r\n\r\n"
    )
    rows = collect_derivatives(
        spark,
        [
            response(chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
            response("été".encode(), "Transfer-Encoding: chunked"),
            response(
                zlib.compress("été".encode(), wbits=-15), "Content-Encoding: deflate"
            ),
            response(
                zstandard.compress("ét".encode()) + zstandard.compress("é".encode()),
                "Content-Encoding: zstd",
            ),
            response(
                "été".encode("latin-1"), "Content-Type: text/plain; charset=ISO-8859-1"
            ),
            response("<meta charset='windows-1252'>été".encode("cp1252")),
            response("été".encode("utf-16"), "Content-Type: text/html; charset=utf-8"),
            response("été".encode(), "Content-Type: text/html; charset=no-such-thing"),
        ],
    )
    assert {(row.status, row.digests_ok, row.text) for row in rows} == {
        ("converted", True, "été")
    }


@pytest.mark.parametrize(
    ("text", "actual", "content_type"),
    [
        ("<meta charset=koi8-r>лето", "koi8-r", "text/html; charset=none"),
        ("<meta charset=koi8-r>лето", "cp1251", "text/html; charset=windows-1251"),
        ("<meta charset=UTF-16>été", "utf-8", "text/html"),
        ("“5 €”", "cp1252", "text/html; charset=ISO-8859-1"),
        ("繁體", "gbk", "text/html; charset=GB2312"),
        ("été", "utf-8", "text/html; charset=base64"),
    ],
)
def test_decodes_mislabeled_charsets_like_browsers(text, actual, content_type):
    assert decode_text(text.encode(actual), content_type) == text


def test_assigns_status_to_invalid_and_edge_case_records(spark):
    valid_record = response(b"<p>text</p>")
    cases = [
        (None, "malformed", None),
        (b"", "malformed", None),
        (b"\xff not a record", "malformed", None),
        (valid_record[:-9], "malformed", None),
        (response(b"", kind="request"), "not_response", None),
        (response(b"\x89PNG", "Content-Type: image/png"), "not_text", True),
        (response(b"\xff not gzip", "Content-Encoding: gzip"), "undecodable", True),
        (
            response(gzip.compress(bytes(2000)), "Content-Encoding: gzip"),
            "too_large",
            True,
        ),
        (
            response(b"\xff not zstandard", "Content-Encoding: zstd"),
            "undecodable",
            True,
        ),
        (
            response(zstandard.compress(bytes(2000)), "Content-Encoding: zstd"),
            "too_large",
            True,
        ),
        (valid_record.replace(b">text<", b">test<"), "converted", False),
        (
            valid_record.replace(b"Digest", b"Other").replace(
                b"WARC-Record-ID", b"X-Id"
            ),
            "converted",
            None,
        ),
        (response(b"&#" + b"9" * 5000 + b"; &#xD800;"), "converted", True),
        *(
            (response((text or "").encode()), "converted", True)
            for text in EDGE_CASE_TEXTS
        ),
    ]
    rows = collect_derivatives(
        spark, [record for record, *_ in cases], max_inflated_bytes=1000
    )
    assert [(row.status, row.digests_ok) for row in rows] == [
        case[1:] for case in cases
    ]
    for row in rows:
        assert (row.conversion_record is not None) == (row.status == "converted")
        assert (row.metadata_record is None) == (
            row.status in ("malformed", "not_response")
        )
    assert collect_derivatives(spark, []) == []


def test_converts_very_long_page_without_truncation(spark):
    (row,) = collect_derivatives(spark, [response(b"<p>line</p>" * 200_000 + b"end")])
    assert row.text == "line\n" * 200_000 + "end"


def test_archives_round_trip_and_valid_records_are_recovered_from_corrupt_files(
    spark, tmp_path
):
    originals = [
        response(b"WARC/1.0\r\n\r\n" * index, name=str(index)) for index in range(9)
    ]
    write_archives(
        records(spark, [*originals, None]).coalesce(1),
        f"{tmp_path}/two words",
        file_bytes=1000,
    )
    assert len(list(tmp_path.glob("two words/*.warc.gz"))) > 1
    assert (
        sorted(
            row.record
            for row in read_archives(spark, f"{tmp_path}/two words").collect()
        )
        == originals
    )

    (tmp_path / "plain.warc").write_bytes(
        originals[0] + b"noise\r\n" + originals[1][:-9]
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(originals[2]) + gzip.compress(originals[3])[:30]
    )
    recovered = {
        row.record for row in read_archives(spark, f"{tmp_path}/*.warc*").collect()
    }
    assert recovered == {originals[0], originals[1][:-9], originals[2], None}


def test_derive_archives_end_to_end(spark, tmp_path):
    crawl = [
        response(PAGE_HTML.encode()),
        response(b"", kind="request"),
        response(b"GIF", "Content-Type: image/gif", name="2"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, crawl)))
    counts = derive_archives(spark, f"{tmp_path}/crawl.warc.gz", f"{tmp_path}/out")
    assert dict(counts.collect()) == {"converted": 1, "not_response": 1, "not_text": 1}
    metadata, conversions = (
        [
            parse_record(row.record)
            for row in read_archives(spark, f"{tmp_path}/out/{record_type}").collect()
        ]
        for record_type in ("metadata", "conversion")
    )
    assert [record.get("WARC-Refers-To") for record in metadata] == [
        "<urn:test:1>",
        "<urn:test:2>",
    ]
    assert [record.body.decode() for record in conversions] == [EXPECTED_TEXT]
