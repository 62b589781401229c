"""Texts in pieces that tokenizers treat independently, and caches of what is known about a piece."""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
import weakref
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import Any

from tokenizers import Tokenizer

#: Characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces that one of the two generations of a worker's cache holds.
CACHE_PIECES = 500_000
#: Longer pieces are rare and are not kept.
CACHED_CHARS = 64

#: Words with the space before them, and runs of white space: what byte-level tokenizers encode on their own.
split_pieces = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall
#: Words alone: what tokenizers that drop white space encode on their own.
split_words = re.compile(f"[^{SPACE}]+").findall


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, to be sent to tasks, which need not see the file."""
    return Path(path).read_text(encoding="utf-8")


@functools.lru_cache(maxsize=4)
def load_tokenizer(definition: str, special_as_text: bool = False) -> Tokenizer:
    """The tokenizer, without truncation or padding; loaded once per process.

    ``special_as_text`` encodes the strings of special tokens like any other text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    model = Tokenizer.from_str(definition)
    model.encode_special_tokens = special_as_text
    model.no_truncation()
    model.no_padding()
    return model


def special_tokens(model: Tokenizer) -> dict[str, int]:
    """Tokens that are looked for in a text before anything else."""
    return {token.content: number for number, token in model.get_added_tokens_decoder().items()}


def pieces_of(text: str, split: Callable[[str], list[str]], marks: dict[str, int]) -> list[str]:
    """The pieces of a text; special tokens in it are pieces of their own."""
    if not any(mark in text for mark in marks):
        return split(text)
    parts = re.split("(" + "|".join(map(re.escape, marks)) + ")", text)
    return [piece for part in parts for piece in ([part] if part in marks else split(part))]


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


#: What remembers pieces in this process.
_caches: weakref.WeakSet[PieceCache | PieceEncoder] = weakref.WeakSet()


def forget_pieces() -> None:
    """Empty the piece caches of this worker process, for tasks that do not use them and need the memory."""
    for cache in list(_caches):
        cache.forget()


class PieceEncoder:
    """Token ids of pieces, from a tokenizer with a byte-level vocabulary.

    Most unseen pieces are one word, perhaps with closing punctuation.  For these the tokenizer's own
    normalising and splitting would change nothing but the case, so they go straight to its merge model,
    which is several times faster.  All others take the full way.  Words are remembered without their
    closing punctuation, and without their case where the tokenizer drops it.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self.tokenizer = load_tokenizer(definition, special_as_text)
        self.model = self.tokenizer.model
        self.lowers = '"Lowercase"' in json.dumps(json.loads(definition)["normalizer"])
        self.letters = {ord(chr(b)): letter for b, letter in byte_letters().items()}
        self.closings: dict[str, list[int]] = {"": []}
        self.forget()
        _caches.add(self)

    def forget(self) -> None:
        """Drop the remembered words."""
        self.words: dict[str, bytes] = {}  # ids as unsigned integers, which take a quarter of a list's memory

    def encode(self, pieces: list[str]) -> list[list[int]]:
        out, rest = [], []
        for piece in pieces:
            core = piece.rstrip(".,;:!?")
            closing = piece[len(core):]
            if self.lowers:
                core = core.lower()
            word = core[1:] if core[:1] == " " else core
            if not word.isalpha() or not (word.isascii() or unicodedata.is_normalized("NFC", word) and "Σ" not in piece):
                rest.append((len(out), piece))
                out.append([])
                continue
            if closing not in self.closings:
                self.closings[closing] = self._full([closing])[0]
            ids = self.words.get(core)
            if ids is None:
                if len(self.words) >= CACHE_PIECES:
                    self.words.clear()
                letters = core if core is word and core.isascii() else core.encode().decode("latin-1").translate(self.letters)
                ids = self.words[core] = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
            out.append(memoryview(ids).cast("I").tolist() + self.closings[closing])
        for (place, _), ids in zip(rest, self._full([piece for _, piece in rest]), strict=True):
            out[place] = ids
        return out

    def _full(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)] if texts else []


class PieceCache:
    """What ``work`` answers about pieces, remembered in two generations.

    A full generation becomes the older one, and pieces that are met again return to the new one, so
    frequent pieces stay.  A generation holds about ``size`` pieces; ``known`` holds answers that are
    never dropped.  Keep a cache in the worker process, so that later tasks find it filled.
    """

    def __init__(self, work: Callable[[list[str]], list[Any]], known: dict[str, Any] | None = None, size: int = CACHE_PIECES):
        self.work, self.known, self.size = work, known or {}, size
        self.forget()
        _caches.add(self)

    def forget(self) -> None:
        """Drop all answers but the known ones."""
        self.table, self.older = dict(self.known), {}

    def look_up(self, pieces: list[str]) -> list[Any]:
        table = self.table
        missing = set(pieces).difference(table)
        if missing and len(table) > self.size + len(self.known):
            self.older, self.table = table, dict(self.known)
            table = self.table
            missing = set(pieces).difference(table)
        if not missing:
            return list(map(table.__getitem__, pieces))
        older = self.older
        table.update([(piece, older[piece]) for piece in missing if piece in older])
        asked = [piece for piece in missing if piece not in table]
        table.update(zip(asked, self.work(asked), strict=True))
        answers = list(map(table.__getitem__, pieces))
        for piece in asked:
            if len(piece) > CACHED_CHARS:
                del table[piece]
        return answers
