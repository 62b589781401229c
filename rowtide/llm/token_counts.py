"""Token counts of documents by a two-tier lookup on the map side.

Byte-level tokenizers cut a text at white space first, and what lies between two
cuts (a *piece*: a word with the space before it, or a run of white space) is
encoded on its own.  So a text has as many tokens as its pieces together.

The first tier is a compact table of the most frequent pieces of the whole
corpus and their token counts; it has a fixed size and is sent to every task.
Pieces that it lacks go through a cache in each Python worker, and only unseen
ones reach the tokenizer.  Pieces are never shuffled: to find the frequent ones,
each task sends just its own short list of candidates.

Defined results: null texts count as empty (0 bytes, 0 tokens); repeated rows
are counted each; other columns do not matter.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.pieces import PieceCache, PieceEncoder, pieces_of, read_tokenizer, special_tokens, split_pieces

#: Entries of the table that every task gets, and candidates that a task proposes for it.
TABLE_PIECES = 1 << 15
TASK_PIECES = 1 << 12
#: Longer pieces stay out of the table, which bounds its size in bytes.
LONGEST_PIECE = 48
#: Documents with more tokens than this are marked.
TOKEN_LIMIT = 512


def frequent_pieces(docs: DataFrame, size: int = TABLE_PIECES, per_task: int = TASK_PIECES) -> list[str]:
    """The most frequent pieces of all texts, as far as tasks rank them among their own most frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(split_pieces(text or ""))
                if len(seen) > 64 * per_task:
                    seen = Counter(dict(seen.most_common(16 * per_task)))
        best = [(p, n) for p, n in seen.most_common(per_task) if len(p) <= LONGEST_PIECE and "\0" not in p]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in best], pa.string()),
                                          pa.array([n for _, n in best], pa.int64())], names=["piece", "n"])

    ranked = (docs.select(F.make_valid_utf8("text").alias("text")).mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "piece").limit(size))
    return [r["piece"] for r in ranked.select("piece").collect()]


@functools.lru_cache(maxsize=2)
def _lengths(definition: str, frequent: str, sizes: bytes) -> tuple[PieceCache, dict[str, int]]:
    """Token counts of pieces, remembered by the worker process; and the special tokens."""
    known = {piece: n for piece, n in zip(frequent.split("\0"), sizes, strict=False) if n < 255}
    encoder = PieceEncoder(definition)
    return PieceCache(lambda pieces: list(map(len, encoder.encode(pieces))), known), special_tokens(encoder.tokenizer)


def count_tokens(docs: DataFrame, tokenizer: str, token_limit: int = TOKEN_LIMIT, id_column: str = "doc_id") -> DataFrame:
    """Size of every text: the id, n_bytes, n_tokens, over_limit.

    ``tokenizer`` is the path of a byte-level tokenizer file of the tokenizers library.
    """
    definition = read_tokenizer(tokenizer)
    frequent = frequent_pieces(docs)
    lengths = map(len, PieceEncoder(definition).encode(frequent))
    table = docs.sparkSession.sparkContext.broadcast(("\0".join(frequent), bytes(min(n, 255) for n in lengths)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, marks = _lengths(definition, *table.value)
        for batch in batches:
            found, sizes = [], []
            for text in batch["text"].to_pylist():
                text = text or ""
                sizes.append(len(text.encode()))
                found.append(sum(cache.look_up(pieces_of(text, split_pieces, marks))))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(found, pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.make_valid_utf8("text").alias("text"))
    counted = texts.mapInArrow(
        count, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > token_limit).alias("over_limit"))
