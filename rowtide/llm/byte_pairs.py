"""Byte-pair encoding and decoding with ranks held in one contiguous array per word.

A word starts as one part per byte.  Next to the parts stands an array with the
merge rank of every two neighbours.  The smallest rank is found by scanning, the
boundary between its two parts is deleted, and the ranks on both sides are
looked up anew, until no neighbours can merge.  Short words of similar length
are worked on together, one row each.  For long words scanning would take
quadratic time, so their ranks wait in a heap instead.

Defined results: a null text is an empty one, with no ids and an empty decoded
text; strings of special tokens inside a text become those tokens; rows are
encoded one by one, so repeated rows and other columns do not matter.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.pieces import PieceCache, byte_letters, pieces_of, read_tokenizer, split_pieces
from rowtide.llm.words import chunks

#: How byte-level vocabularies split a text before encoding.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words of more bytes count as long.
SHORT_BYTES = 48
_GROUP_WORDS = 2048
#: Pieces that one generation of a worker's cache holds; texts, ids and decoded texts need memory beside it.
CACHE_PIECES = 250_000
_NO_MERGE = np.int64(1 << 40)


class BytePairs:
    """A byte-level vocabulary: encodes words and decodes ids."""

    def __init__(self, definition: str):
        model = (content := json.loads(definition))["model"]
        vocabulary, letters = model["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.first_parts = np.array([vocabulary[letters[b]] for b in range(256)])
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        keys = np.array([(vocabulary[a] << 32) + vocabulary[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        bytes_of = {letter: b for b, letter in letters.items()}
        self.texts = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, number in vocabulary.items():
            self.texts[number] = bytes(bytes_of[c] for c in token) if all(c in bytes_of for c in token) else token.encode()
        for token, number in self.special.items():
            self.texts[number] = token.encode()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of neighbouring parts; a part of -1 is none."""
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], _NO_MERGE)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        out = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        short = [i for i in order if 0 < len(words[i]) <= SHORT_BYTES]
        for begin in range(0, len(short), _GROUP_WORDS):
            self._merge_rows(words, short[begin:begin + _GROUP_WORDS], out)
        for i in order:
            if len(words[i]) > SHORT_BYTES:
                out[i] = self._merge_long(words[i])
        return out

    def _merge_rows(self, words: list[bytes], which: list[int], out: list[bytes]) -> None:
        width = max(len(words[i]) for i in which)
        sizes = np.array([len(words[i]) for i in which])
        data = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in which), np.uint8).reshape(-1, width)
        columns, rows = np.arange(width + 1), np.array(which)
        parts = np.full((len(which), width + 1), -1, np.int64)
        parts[:, :-1] = np.where(columns[:-1] < sizes[:, None], self.first_parts[data], -1)
        ranks = np.full_like(parts, _NO_MERGE)
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == _NO_MERGE
            if done.any():
                held = parts[done] >= 0
                ids, ends = parts[done][held].astype("<u4").tobytes(), np.cumsum(held.sum(1)).tolist()
                for i, a, b in zip(rows[done].tolist(), [0, *ends], ends, strict=False):
                    out[i] = ids[4 * a:4 * b]
                parts, ranks, rows, at, best = (x[~done] for x in (parts, ranks, rows, at, best))
                if not len(rows):
                    break
            each = np.arange(len(rows))
            kept = np.minimum(columns + (columns > at[:, None]), width)  # without the boundary after `at`
            parts, ranks = np.take_along_axis(parts, kept, 1), np.take_along_axis(ranks, kept, 1)
            parts[each, at] = self.merged[best]
            ranks[each, at] = self.rank(parts[each, at], parts[each, at + 1])
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.rank(parts[inner, at[inner] - 1], parts[inner, at[inner]])

    def _merge_long(self, word: bytes) -> bytes:
        parts = self.first_parts[np.frombuffer(word, np.uint8)]
        ranks = self.rank(parts[:-1], parts[1:])
        waiting = [(r, i, i + 1) for i, r in enumerate(ranks.tolist()) if r < _NO_MERGE]
        heapq.heapify(waiting)
        parts, before, after = parts.tolist(), list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        known = self.pairs
        while waiting:
            rank, i, j = heapq.heappop(waiting)
            if parts[i] < 0 or after[i] != j or j >= len(parts) or known.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (r := known.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(waiting, (r, a, b))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    @functools.cached_property
    def pairs(self) -> dict[tuple[int, int], int]:
        """Ranks by pair, for long words."""
        return {(k >> 32, k & 0xFFFFFFFF): r for k, r in zip(self.keys.tolist(), self.ranks.tolist(), strict=True)}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece of text, which may hold several words or be a special token."""
        words = [SPLIT.findall(p) if p not in self.special else [] for p in pieces]
        found = iter(self.encode_words([w.encode() for group in words for w in group]))
        return [next(found) if len(group) == 1 else b"".join([next(found) for _ in group]) if group
                else np.array([self.special[p]], "<u4").tobytes() for p, group in zip(pieces, words, strict=True)]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load_pairs(definition: str) -> BytePairs:
    return BytePairs(definition)


@functools.lru_cache(maxsize=2)
def _piece_ids(definition: str) -> PieceCache:
    """Ids of pieces, remembered by the worker process."""
    return PieceCache(load_pairs(definition).encode_pieces, size=CACHE_PIECES)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every document's token ids, and the text they decode to: doc_id, ids, decoded.

    ``tokenizer`` is the path of a byte-level tokenizer file of the tokenizers library.
    """
    definition = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_pairs(definition)
        cache = _piece_ids(definition)
        for batch in batches:
            done = 0
            for group in chunks(batch["text"]):
                pieces = [pieces_of(text or "", split_pieces, model.special) for text in group]
                answers = iter(cache.look_up(list(itertools.chain.from_iterable(pieces))))
                found = [b"".join(itertools.islice(answers, len(p))) for p in pieces]
                ids = np.frombuffer(b"".join(found), "<u4").astype(np.int32)
                ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
                texts = [model.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(group)), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                     pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])
                done += len(group)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8("text").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
