"""Derivatives of web archive records: linked metadata and plain text for every response.

Each WARC ``response`` record gives a ``metadata`` record, with what the source
said about itself, and a ``conversion`` record with the page's text.  Both name
the source record in ``WARC-Refers-To`` and keep its target, date and digests, so
a derivative can be traced to its source and checked against it.  Bodies stored as
they were sent, in chunks or compressed, are joined and unpacked first.

Defined results: a null, empty or unreadable record gives one row of type
``unreadable`` and no record; records of other types give no rows; a response
without a body, or with one that is not text, gives an empty conversion; repeated
records give equal derivatives; other columns do not matter.  A body that cannot be
unpacked wholly gives the text before the fault, and its metadata record names the
coding in ``undecoded``.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.http_bodies import undo_codings

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|svg)\b[^>]*>.*?</\1\s*>|<(?:script|style)\b.*\Z|<[!?][^>]*>",
                     re.S | re.I)
_BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
                     r"|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z][^>]*>")
_BLANKS = re.compile(r"[ \t\r\f\v\xa0]+")
_LINES = re.compile(r" ?\n[\n ]*")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

_FIELDS = [("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
           ("warc_date", pa.string()), ("source_payload_digest", pa.string()), ("block_digest", pa.string()),
           ("http_status", pa.int32()), ("http_headers", pa.map_(pa.string(), pa.string())), ("text", pa.string()),
           ("record", pa.binary())]
_SCHEMA = ("id long, record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
           "source_payload_digest string, block_digest string, http_status int, http_headers map<string,string>, text string, "
           "record binary")


def parse_fields(lines: list[str]) -> dict[str, str]:
    """Named fields by lower-case name; continued lines are joined, and of repeated fields the values."""
    out: dict[str, str] = {}
    name = ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            out[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        if colon and name:
            out[name] = f"{out[name]}, {value.strip()}" if name in out else value.strip()
    return out


def split_head(data: bytes) -> tuple[list[str], bytes]:
    """First lines of a record or message up to the empty line, and what follows.

    Lines end with CR LF, or with a bare LF, as some servers send them.
    """
    end = _HEAD_END.search(data)
    head, rest = (data[:end.start()], data[end.end():]) if end else (data, b"")
    return [line.removesuffix("\r") for line in head.decode("utf-8", "replace").split("\n")], rest


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_text(markup: str) -> str:
    """Visible text of a page: one line per block of the page, single spaces, no markup."""
    text = _TAG.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", markup)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def build_record(fields: dict[str, str], block: bytes) -> bytes:
    """A WARC/1.1 record as it stands in an archive file."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _decode(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type.encode()) or _CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record: bytes | None) -> list[dict]:
    """The derivatives of one record, as rows."""
    lines, block = split_head(record or b"")
    fields = parse_fields(lines[1:])
    if not lines[0].startswith("WARC/") or not fields.get("warc-type") or not fields.get("warc-record-id"):
        return [{"record_type": "unreadable"}]
    if fields["warc-type"].lower() != "response":
        return []
    length = fields.get("content-length", "")
    block = block[:int(length)] if length.isdecimal() else block.removesuffix(b"\r\n\r\n")
    http, message = split_head(block)
    status = re.match(r"HTTP/\S+ (\d{3})", http[0])
    headers = parse_fields(http[1:])
    kind = headers.get("content-type", "text/html")
    is_text = re.match(r"text/|application/(xhtml|xml|json)", kind, re.I)
    payload, faults = undo_codings(message, headers.get("transfer-encoding", ""))
    body, more_faults = undo_codings(payload, headers.get("content-encoding", "")) if is_text else (b"", [])
    markup = _decode(body, kind)
    plain = page_text(markup) if "ml" in kind.lower() else markup
    title = _TITLE.search(markup)
    source = fields["warc-record-id"]
    payload_digest = fields.get("warc-payload-digest") or digest(payload)
    about = {"source-payload-digest": payload_digest, "source-block-digest": fields.get("warc-block-digest", ""),
             "http-status": status[1] if status else "", **{f"http-header-{k}": v for k, v in headers.items()},
             "title": " ".join(html.unescape(title[1]).split()) if title else "", "text-length": str(len(plain)),
             "undecoded": ", ".join(faults + more_faults)}
    out = []
    for record_type, content_type, content in (
            ("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about.items() if v).encode()),
            ("conversion", "text/plain; charset=utf-8", plain.encode("utf-8", "replace"))):
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {record_type} {payload_digest}')}>"
        row = {"record_type": record_type, "record_id": own_id, "refers_to": source,
               "target_uri": fields.get("warc-target-uri"), "warc_date": fields.get("warc-date"),
               "source_payload_digest": payload_digest, "block_digest": digest(content)}
        row["record"] = build_record(
            {"WARC-Type": record_type, "WARC-Record-ID": own_id, "WARC-Refers-To": source,
             "WARC-Target-URI": row["target_uri"] or "", "WARC-Date": row["warc_date"] or "",
             "WARC-Block-Digest": row["block_digest"], "Content-Type": content_type}, content)
        out.append(row | {"http_status": int(status[1]) if status else None, "http_headers": list(headers.items()),
                          "text": plain if record_type == "conversion" else None})
    return out


def derivatives(records: DataFrame, id_column: str) -> DataFrame:
    """Metadata and conversion records of all responses.

    ``records`` has an integer ``id_column`` and ``record``, the bytes of one WARC record each.  The
    result has the id, what names and links the derivative, the page's text, and ``record``, its bytes;
    an archive file is these bytes one after another.
    """
    kinds = pa.schema([("id", pa.int64()), *_FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for name, record in zip(batch["id"].to_pylist(), batch["record"], strict=True):
                found = derive(record.as_py())
                rows += [{"id": name, **row} for row in found]
                size += sum(len(row.get("record", b"")) for row in found)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kinds)

    found = records.select(F.col(id_column).cast("long").alias("id"), F.col("record").cast("binary")).mapInArrow(run, _SCHEMA)
    return found.withColumnRenamed("id", id_column)
