"""Tests for WARC processing. All archives are synthetic, and some are intentionally corrupt."""

import base64
import gzip
import hashlib
import json
import time
import uuid
import zlib

import pytest

from tablesync.llm.warc import HEADERS_SCHEMA, read_warc, write_warc
from tablesync.llm.warc_derivatives import derive_records
from tablesync.llm.web_content import read_response
from tests.llm.corpus import with_conflicting_columns

PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute; menu</title><style>p{}</style>
<meta name=description content='Tea &amp; cake'><script>var t="</p>"</script></head>
<body><!-- <p>hidden --><h1>Crème <b>br</b>ûlée</h1><p>1 < 2,
see <a title="a>b" href="/x?a=1&amp;b=2">more</a><br>End<img src=i.png>"""
PAGE_TEXT = "Crème brûlée\n1 < 2, see more\nEnd"


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(body: bytes, content_type: str = "text/html", extra: str = "") -> bytes:
    return (
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n{extra}\r\n".encode()
        + body
    )


def build_warc_record(block: bytes, *header_lines: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *header_lines, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def create_records_df(spark, rows):
    return spark.createDataFrame(rows, f"headers {HEADERS_SCHEMA}, block binary")


def test_response_produces_linked_metadata_and_conversion_records(spark, tmp_path):
    block = http(PAGE.encode(), extra="Set-Cookie: a\r\nSet-Cookie: b\r\n")
    source_headers = {
        "warc-type": "response",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Target-URI": "http://example.org/",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": digest(PAGE.encode()),
    }
    header_lines = map(": ".join, source_headers.items())
    members = [
        build_warc_record(b"GET /", "WARC-Type: request"),
        build_warc_record(block, *header_lines),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    metadata, conversion = derive_records(read_warc(spark, str(tmp_path))).collect()

    for record_type, derived in (("metadata", metadata), ("conversion", conversion)):
        headers = dict(derived.headers)
        expected_id = uuid.uuid5(uuid.NAMESPACE_URL, f"<urn:x:1>#{record_type}").urn
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            record_type,
            f"<{expected_id}>",
        )
        assert headers["WARC-Refers-To"] == "<urn:x:1>"
        for name in ("Target-URI", "Date", "Block-Digest", "Payload-Digest"):
            assert headers[f"WARC-Refers-To-{name}"] == source_headers[f"WARC-{name}"]
        assert headers["WARC-Block-Digest"] == digest(derived.block)
        assert headers["Content-Length"] == str(len(derived.block))
    assert dict(metadata.headers)["WARC-Concurrent-To"] == headers["WARC-Record-ID"]
    assert conversion.block.decode() == PAGE_TEXT

    payload = json.loads(metadata.block)
    assert payload["warc"]["intact"] is True
    assert [tuple(entry.values()) for entry in payload["warc"]["headers"]][:-1] == [
        *source_headers.items()
    ]
    assert [entry["value"] for entry in payload["http"]["headers"]] == [
        "text/html",
        "a",
        "b",
    ]
    assert payload["html"] == {
        "title": "Café menu",
        "metas": [{"name": "description", "value": "Tea & cake"}],
        "links": [
            {"tag": "a", "url": "/x?a=1&b=2", "text": "more"},
            {"tag": "img", "url": "i.png"},
        ],
    }


def test_derive_records_handles_edge_cases(spark):
    response_headers = [("WARC-Type", "response")]
    corrupt_headers = [
        *response_headers,
        ("WARC-Block-Digest", digest(b"other")),
        (None, None),
    ]
    rows = [
        (None, b"x"),
        ([], None),
        (response_headers, None),
        (corrupt_headers, http(b"\x89PNG", "image/png")),
    ]
    rows += [(response_headers, http(b""))] * 2
    derived = derive_records(
        with_conflicting_columns(create_records_df(spark, rows))
    ).collect()
    record_types = [dict(row.headers)["WARC-Type"] for row in derived]
    assert record_types == ["metadata", "metadata", *["metadata", "conversion"] * 2]
    assert json.loads(derived[0].block)["http"] == {"problem": "not HTTP"}
    assert json.loads(derived[1].block)["warc"]["intact"] is False
    assert derived[2:4] == derived[4:] and derived[3].block == b""
    assert len({dict(row.headers)["WARC-Refers-To"] for row in derived}) == 3
    assert derive_records(create_records_df(spark, [])).collect() == []


@pytest.mark.parametrize("compress", [True, False])
def test_write_read_round_trip_preserves_blocks(spark, tmp_path, compress):
    blocks = [
        b"",
        bytes(range(256)) * 20_000,
        b"\r\n\r\n" + build_warc_record(b"inner") + b"\r\n\r",
        b"\r",
    ]
    rows = [
        ([("N", str(n)), ("content-length", "1")], block)
        for n, block in enumerate(blocks)
    ]
    rows.append(([("N", "two\r\nlines é"), ("Gone", None)], None))
    write_warc(
        create_records_df(spark, rows).coalesce(2), str(tmp_path / "out"), compress
    )
    actual = read_warc(spark, str(tmp_path / "out"), compress).collect()
    expected = {str(n): block for n, block in enumerate(blocks)} | {"two lines é": b""}
    assert {dict(row.headers)["N"]: row.block for row in actual} == expected
    assert [(len(row.headers), row.problem) for row in actual] == [(2, None)] * len(
        rows
    )

    write_warc(create_records_df(spark, []), str(tmp_path / "empty"), compress)
    assert read_warc(spark, str(tmp_path / "empty"), compress).collect() == []


def test_each_record_is_written_as_separate_gzip_member(spark, tmp_path):
    blocks = [b"one", b"", b"long " * (4 << 20), b"\0last\0"]
    rows = [([("N", str(n))], block) for n, block in enumerate(blocks)]
    write_warc(create_records_df(spark, rows).coalesce(1), str(tmp_path / "out"))
    (archive,) = tmp_path.glob("out/part-*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    expected = [
        build_warc_record(block, f"N: {n}").replace(b"1.0", b"1.1")
        for n, block in enumerate(blocks)
    ]
    assert list(filter(None, members)) == expected
    assert [
        row.block for row in read_warc(spark, str(tmp_path / "out")).collect()
    ] == blocks


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    parts = [b"junk\r\nmore\r\n", build_warc_record(b"one", "A: folded", "\tvalue")]
    parts += [
        b"WARC/1.0\r\nContent-Length: many\r\n\r\nlost\r\n",
        build_warc_record(b"two"),
    ]
    parts.append(build_warc_record(b"cut off here, well before the end")[:-25])
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(b"".join(parts)))
    actual = read_warc(spark, str(tmp_path)).collect()
    assert [row.problem for row in actual] == [
        "no record",
        None,
        "no length",
        None,
        "truncated",
    ]
    assert (
        dict(actual[1].headers)["A"] == "folded value"
        and actual[-1].block == b"cut off here"
    )


@pytest.mark.parametrize(
    ("message", "text"),
    [
        (
            http(
                b"3\r\n<p>\r\n2;x\r\nhi\r\n0\r\n\r\n",
                extra="Transfer-Encoding: chunked\r\n",
            ),
            "hi",
        ),
        (http(b"<p>joined", extra="Transfer-Encoding: chunked\r\n"), "joined"),
        (http(gzip.compress(b"hi", mtime=0), extra="Content-Encoding: GZIP\r\n"), "hi"),
        (http(zlib.compress(b"hi")[2:], extra="Content-Encoding: deflate\r\n"), "hi"),
        (http(b"hi", extra="Content-Encoding: br\r\n"), None),
        (http(b"caf\xe9", "text/html; charset=ISO-8859-1"), "café"),
        (http(b"<meta charset='cp1252'>caf\xe9"), "café"),
        (http(b"caf\xe9", "text/html; charset=unknown"), "caf\ufffd"),
        (http(b"<b>as\n is</b>", "text/plain"), "<b>as\n is</b>"),
    ],
)
def test_decodes_response_bodies(message, text):
    assert read_response(message).text == text


@pytest.mark.parametrize(
    "unit", [b"<a ", b"<!--", b"<script>", b'<p a="', b"<a b=c=", b"&#9"]
)
def test_parses_malformed_html_in_linear_time(unit):
    start = time.process_time()
    assert read_response(http(unit * 100_000)).text is not None
    assert time.process_time() - start < 5
