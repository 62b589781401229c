"""Archive derivatives of records made up for the test."""

import gzip
import zlib

import pyarrow as pa
import pytest

from rowtide.llm.archive_derivatives import derivatives, derive, digest, page_text

PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><p>One<br>two &lt;3</p>"
        "<script>var t='</p>';</script><b>th</b>ree</body>")


def response(body: bytes, kind: str = "response", headers: str = "") -> bytes:
    http = b"HTTP/1.1 404 Not Found\r\nContent-Type: text/html\r\nX-Note: a\r\n b\r\n" + headers.encode() + b"\r\n" + body
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://example.com/\r\n"
            f"WARC-Date: 2025-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(http)}\r\n\r\n").encode() + http + b"\r\n\r\n"


def test_text_of_a_page():
    assert page_text(PAGE) == "A & B\nOne\ntwo <3\nthree"


def test_derivatives_link_to_their_source(spark):
    rows = [(1, response(PAGE.encode())), (2, None), (3, b"junk"), (4, response(b"", "request")), (5, response(b"")),
            (None, response(b"x" * 3_000_000))]
    found = derivatives(spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, record binary, text string"), "page_id")
    got = {(r.page_id, r.record_type): r for r in found.collect()}
    assert set(got) == {(i, t) for i in (1, 5, None) for t in ("metadata", "conversion")} | {(2, "unreadable"), (3, "unreadable")}
    text, about = got[1, "conversion"], got[1, "metadata"]
    assert text.text == page_text(PAGE) and text.http_status == 404 and text.http_headers["x-note"] == "a b"
    for record in (text, about):
        head, _, block = bytes(record.record).partition(b"\r\n\r\n")
        assert b"WARC-Refers-To: <urn:uuid:1>" in head and record.source_payload_digest == "sha1:ABC"
        assert digest(block.removesuffix(b"\r\n\r\n")) == record.block_digest
    assert b"source-payload-digest: sha1:ABC" in bytes(about.record) and got[5, "conversion"].text == ""
    assert derivatives(spark.createDataFrame([], "page_id long, record binary"), "page_id").count() == 0


def chunked(data: bytes) -> bytes:
    parts = [data[i:i + 50] for i in range(0, len(data), 50)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\nX-Trailer: a\r\n\r\n"


def packed(data: bytes, codec: str) -> bytes:
    with pa.CompressedOutputStream(out := pa.BufferOutputStream(), codec) as stream:
        stream.write(data)
    return out.getvalue().to_pybytes()


WHOLE = PAGE.encode()
HALVES = gzip.compress(WHOLE[:90]) + gzip.compress(WHOLE[90:])


@pytest.mark.parametrize("headers, body", [
    ("Transfer-Encoding: chunked", chunked(WHOLE)), ("Content-Encoding: gzip", gzip.compress(WHOLE)),
    ("Content-Encoding: x-gzip\r\nTransfer-Encoding: Chunked", chunked(HALVES)), ("Transfer-Encoding: gzip, chunked", chunked(HALVES)),
    ("Content-Encoding: deflate", zlib.compress(WHOLE)), ("Content-Encoding: deflate", zlib.compress(WHOLE, wbits=-15)),
    ("Content-Encoding: br", packed(WHOLE, "brotli")), ("Content-Encoding: gzip, zstd", packed(gzip.compress(WHOLE), "zstd")),
    # unpacked by whoever stored them, under the headers as sent
    ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", WHOLE), ("Content-Encoding: br", WHOLE), ("Content-Encoding: utf-8", WHOLE)])
def test_bodies_as_sent_give_the_text_of_the_page(headers, body):
    about, text = derive(response(body, headers=headers + "\r\n"))
    assert text["text"] == page_text(PAGE) and b"undecoded" not in about["record"]


@pytest.mark.parametrize("coding, body, start", [  # damaged or unknown on purpose
    ("gzip", gzip.compress(WHOLE)[:-30], "A & B\nOne"), ("gzip", gzip.compress(WHOLE)[:-8] + b"\0" * 8, page_text(PAGE)),
    ("br", b"\x1f\x00\x01" * 9, ""), ("compress", b"\x1f\x9d\x90\x00\x01", "")])
def test_bodies_that_cannot_be_unpacked_are_named(coding, body, start):
    about, text = derive(response(body, headers=f"Content-Encoding: {coding}\r\n"))
    assert text["text"].startswith(start) and bool(text["text"]) == bool(start)
    assert f"undecoded: {coding}\r\n".encode() in about["record"]
