"""Hashes of words and word n-grams for whole batches of texts.

Words are looked at as 64-bit hashes, so that counting, comparing and
classifying them runs in numpy over a batch rather than word by word.  A word
hash is a polynomial over the word's bytes, taken from running sums; upper-case
``A-Z`` hashes like lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: White space and ASCII punctuation: what parts words when punctuation must not stick to them.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalnum())

#: Texts are hashed in groups of about this many characters, to bound memory.
CHUNK_CHARS = 1 << 20
_SLICE = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_FIRST_SIZE = 1 << 18


def _byte_values() -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(20)).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    if not _powers or len(_powers["up"]) < size:
        size = max(size, _FIRST_SIZE)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_buffer(buffer: bytes, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every word in ``buffer``, which must end with a separator."""
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    boundary = re.compile(b"[" + re.escape(separators) + b"]")
    data = np.frombuffer(buffer, np.uint8)
    starts, hashes, begin = [], [], 0
    while begin < len(buffer):
        end = boundary.search(buffer, min(begin + _SLICE, len(buffer) - 1)).start() + 1
        part = data[begin:end]
        inside = np.zeros(len(part) + 1, np.int8)
        inside[1:] = ~is_separator[part]
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[:len(part)], out=sums[1:])
        starts.append(first + begin)
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        begin = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def join_texts(texts: list[str | None]) -> tuple[bytes, np.ndarray]:
    """The texts as one buffer, a line break after each, and the position where each begins."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    sizes = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
    return b"\n".join([*parts, b""]), np.cumsum(sizes) - sizes


def word_hashes(texts: list[str | None], separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and offsets: text i has words ``offsets[i]:offsets[i + 1]``."""
    buffer, positions = join_texts(texts)
    starts, hashes = hash_buffer(buffer, separators)
    return hashes, np.append(np.searchsorted(starts, positions), len(starts))


def owners(offsets: np.ndarray) -> np.ndarray:
    """The text number of each word."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def chained(hashes: np.ndarray, offsets: np.ndarray, steps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word groups: each word with those at ``steps`` after it; and the text number of each group.

    Groups never cross texts.  ``(1,)`` gives bigrams, ``(2,)`` skip-grams over one word.
    """
    ends = np.repeat(offsets[1:], np.diff(offsets))
    at = np.flatnonzero(np.arange(len(hashes)) + steps[-1] < ends)
    out = hashes[at]
    for step in steps:
        out = out * _STEP + hashes[at + step]
    return mix(out + np.uint64(sum(steps))), owners(offsets)[at]


def shingles(hashes: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and their offsets by text.

    A text with fewer words gives its whole word sequence as one shingle; one without words gives none.
    """
    at = np.arange(len(hashes))
    sizes = np.diff(offsets)
    ends, firsts = np.repeat(offsets[1:], sizes), np.repeat(offsets[:-1], sizes)
    out = np.zeros(len(hashes), np.uint64)
    for step in range(words):
        later = np.zeros(len(hashes), np.uint64)
        later[:max(0, len(hashes) - step)] = hashes[step:]
        later[at + step >= ends] = 0
        out = out * _STEP + later
    counts = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
    return mix(out[(at + words <= ends) | (at == firsts)]), np.concatenate(([0], np.cumsum(counts)))


def chunks(texts: Iterable[str | None] | pa.Array, chars: int = CHUNK_CHARS) -> Iterator[list[str | None]]:
    """Consecutive groups of texts of about ``chars`` characters; a longer text is a group of its own.

    The texts of an Arrow array become Python strings only when their group is asked for.
    """
    if isinstance(texts, pa.Array):
        texts = (text.as_py() for text in texts)
    group, size = [], 0
    for text in texts:
        length = len(text or "")
        if group and size + length > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += length
    if group:
        yield group
