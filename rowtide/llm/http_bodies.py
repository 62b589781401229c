"""Bodies of HTTP messages as they were before servers packed them for the wire.

``Transfer-Encoding`` and ``Content-Encoding`` name codings in the order they were
applied; they are undone last to first.  gzip, deflate, br, zstd and chunked are known.

Defined results: a body cut short or damaged gives what comes before the fault; a
body that is not in the form its header names is taken as stored, since many
archives keep the headers of bodies they unpacked; what is still binary then, or
packed in an unknown way, gives nothing.  Faults are reported, plain stored bodies are not.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
#: Bytes that packed data is full of and text has none of.
_BINARY = re.compile(rb"[\x00-\x08\x0e-\x1a\x1c-\x1f]")


def _chunked(data: bytes) -> Iterator[bytes]:
    at = 0
    while size := _CHUNK.match(data, at):
        length, at = int(size[1], 16), size.end()
        if not length:
            return
        yield data[at:at + length]
        at += length
        if end := _LINE_END.match(data, at):
            at = end.end()
    raise ValueError("no last chunk")


def _inflated(data: bytes, bits: int, step: int) -> Iterator[bytes]:
    while True:
        stream = zlib.decompressobj(bits)
        for begin in range(0, len(data), step):
            yield stream.decompress(data[begin:begin + step])
            if stream.eof:
                break
        if not stream.eof:
            raise ValueError("no end of stream")
        data = stream.unused_data + data[begin + step:]
        if bits < 16 or not data.startswith(b"\x1f\x8b"):  # only gzip has further members
            return


def _unpacked(data: bytes, coding: str, step: int) -> Iterator[bytes]:
    """The plain data in pieces; ``step`` bytes at a time, so that a fault takes little with it."""
    if coding == "chunked":
        yield from _chunked(data)
    elif coding == "gzip":
        yield from _inflated(data, 31, step)
    elif coding == "deflate":  # by the standard with a zlib header, from some servers without
        has_header = len(data) > 1 and data[0] & 15 == 8 and int.from_bytes(data[:2]) % 31 == 0
        yield from _inflated(data, 15 if has_header else -15, step)
    elif coding in ("br", "zstd"):
        stream = pa.CompressedInputStream(pa.BufferReader(data), "brotli" if coding == "br" else coding)
        while piece := stream.read(step):
            yield piece
    else:
        raise ValueError("unknown coding")


def _undone(data: bytes, coding: str) -> tuple[bytes, bool]:
    """The plain data up to its end or first fault, and whether it is whole."""
    for step in (1 << 20, 1):
        pieces = []
        try:
            for piece in _unpacked(data, coding, step):
                pieces.append(piece)
            return b"".join(pieces), True
        except (ValueError, OSError, zlib.error):
            continue
    return b"".join(pieces), False


def undo_codings(data: bytes, header: str) -> tuple[bytes, list[str]]:
    """``data`` without the codings that ``header`` lists, and those that could not be undone wholly."""
    faults = []
    for coding in reversed(header.lower().split(",")):
        coding = coding.strip().removeprefix("x-")
        if not data or coding in ("", "identity"):
            continue
        plain, whole = _undone(data, coding)
        if not whole and not plain and (coding == "chunked" or not _BINARY.search(data)):
            continue
        data = plain
        if not whole:
            faults.append(coding)
    return data, faults
