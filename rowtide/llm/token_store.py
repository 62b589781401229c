"""Token store: the token ids of documents in directly addressable codes.

Documents are stored in ascending ``doc_id`` order, whole documents together in
*segments*, one segment per row of Parquet files.  A segment's ids are cut into
chunks of eight bits.  The lowest chunks of all ids form the first level; a
bitmap marks the ids that go on, and their next chunks form the second level,
and so forth.  Small ids so take one byte.  A directory of running bit counts
finds an id's place on the next level, which gives access to any single token
without decoding those before it.

Layout of a segment's ``codes``, little-endian: number of ids (4 bytes), then per
level its codes (1 byte each), its bitmap (least significant bit first) and the
directory (4 bytes per 512 bits: set bits before them).  A level has as many
codes as the bitmap above it has bits set; the last bitmap has none.

Defined results: a null text is an empty document; rows without ``doc_id`` come
first; rows repeating a ``doc_id`` are stored one after another; an empty table
gives an empty store.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.pieces import PieceCache, PieceEncoder, pieces_of, read_tokenizer, special_tokens, split_words

#: A segment is closed when it has so many tokens.
SEGMENT_TOKENS = 1 << 18
CHUNK_BITS = 8
DIRECTORY_BITS = 512

_SCHEMA = "part int, segment int, tokens_before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, codes binary"


def encode_levels(ids: np.ndarray) -> bytes:
    """Directly addressable codes of the ids (unsigned 32-bit)."""
    out, left = [np.array([len(ids)], "<u4").tobytes()], ids.astype(np.uint32)
    while len(left):
        out.append(left.astype(np.uint8).tobytes())
        left >>= CHUNK_BITS
        further = left > 0
        bits = np.packbits(further, bitorder="little")
        filled = np.pad(bits, (0, -len(bits) % (DIRECTORY_BITS // 8))).reshape(-1, DIRECTORY_BITS // 8)
        sums = np.bitwise_count(filled).sum(1, dtype=np.uint32)
        out += [bits.tobytes(), (np.cumsum(sums) - sums).astype("<u4").tobytes()]
        left = left[further]
    return b"".join(out)


class Codes:
    """Reads ids from the codes of a segment."""

    def __init__(self, data: bytes):
        self.size = count = int(np.frombuffer(data, "<u4", 1)[0])
        self.levels, at = [], 4
        while count:
            parts = []
            for kind, length in ((np.uint8, count), (np.uint8, -(-count // 8)), ("<u4", -(-count // DIRECTORY_BITS))):
                parts.append(np.frombuffer(data, kind, length, at))
                at += parts[-1].nbytes
            self.levels.append(parts)
            count = int(parts[2][-1] + np.bitwise_count(parts[1][(len(parts[2]) - 1) * (DIRECTORY_BITS // 8):]).sum())

    def token(self, place: int) -> int:
        """The id at one place; reads one code per level and at most 64 bytes of a bitmap."""
        value = 0
        for level, (codes, bits, directory) in enumerate(self.levels):
            value |= int(codes[place]) << (CHUNK_BITS * level)
            byte, bit = divmod(place, 8)
            if not bits[byte] >> bit & 1:
                break
            block = place // DIRECTORY_BITS
            before = int(np.bitwise_count(bits[block * (DIRECTORY_BITS // 8):byte]).sum())
            place = int(directory[block]) + before + int(np.bitwise_count(bits[byte] & np.uint8((1 << bit) - 1)))
        return value

    def all_tokens(self) -> np.ndarray:
        """All ids, in order."""
        out = np.zeros(0, np.uint32)
        for codes, bits, _ in reversed(self.levels):
            values = codes.astype(np.uint32)
            values[np.unpackbits(bits, count=len(codes), bitorder="little").view(bool)] |= out << np.uint32(CHUNK_BITS)
            out = values
        return out


@functools.lru_cache(maxsize=2)
def _word_tokens(definition: str) -> tuple[PieceCache, dict[str, int]]:
    """Tokens of single words, remembered by the worker process; and the special tokens."""
    encoder = PieceEncoder(definition)
    return (PieceCache(lambda words: [array("I", ids).tobytes() for ids in encoder.encode(words)]),
            special_tokens(encoder.tokenizer))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every text, add ``end_id`` after each document, and write the store to ``path``.

    ``tokenizer`` is the path of a tokenizers file of the kind that drops white space, so that words
    are encoded on their own and once per worker while its cache has room.
    """
    definition = read_tokenizer(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, marks = _word_tokens(definition)
        part, number, before = TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        names, sizes, tokens, waiting = [], [], [], 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"part": part, "segment": number, "tokens_before": before, "n_tokens": waiting, "doc_ids": names,
                  "doc_tokens": sizes, "codes": encode_levels(np.frombuffer(b"".join(tokens), "<u4"))}],
                pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("tokens_before", pa.int64()),
                           ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("doc_tokens", pa.list_(pa.int64())), ("codes", pa.binary())]))

        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                tokens.append(b"".join(cache.look_up(pieces_of(text.as_py() or "", split_words, marks))) + end)
                names.append(name)
                sizes.append(len(tokens[-1]) // 4)
                waiting += sizes[-1]
                if waiting >= SEGMENT_TOKENS:
                    yield segment()
                    number, before = number + 1, before + waiting
                    names, sizes, tokens, waiting = [], [], [], 0
        if names:
            yield segment()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8("text").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, _SCHEMA).write.option("compression", "none").parquet(path)


def _placed_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``, the number of tokens in all segments before."""
    segments = spark.read.schema(_SCHEMA).parquet(path)
    # one row per task that wrote
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("part_start"))
    return segments.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("tokens_before"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (tokens of all documents before it), tokens.

    ``tokens`` are the ids as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = Codes(batch["codes"][row].as_py()).all_tokens().astype("<u4").tobytes()
                ends = np.cumsum(batch["doc_tokens"][row].values.to_numpy())
                starts = np.append(0, ends[:-1])
                tokens = [data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(starts + batch["start"][row].as_py()), pa.array(tokens, pa.binary())],
                    names=["doc_id", "start", "tokens"])

    segments = _placed_segments(spark, path).select("start", "doc_ids", "doc_tokens", "codes")
    return segments.mapInArrow(unpack, "doc_id long, start long, tokens binary")


def tokens_at(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """The token at each ``place`` (long) of the whole store: place, token; places outside the store are left out.

    Only the segments that hold a wanted place are opened, and only the wanted tokens are read from them.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, start = Codes(batch["codes"][row].as_py()), batch["start"][row].as_py()
                wanted = batch["places"][row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted, pa.int64()), pa.array([codes.token(p - start) for p in wanted], pa.int64())],
                    names=["place", "token"])

    segments = _placed_segments(spark, path)
    spans = segments.select("part", "segment", "start", "n_tokens")
    # a place and the segments that may hold it share a stretch of SEGMENT_TOKENS places
    stretch = F.explode(F.sequence(F.floor(F.col("start") / SEGMENT_TOKENS),
                                   F.floor((F.col("start") + F.col("n_tokens") - 1) / SEGMENT_TOKENS)))
    found = (places.select(F.col("place").cast("long").alias("place")).distinct()
             .withColumn("stretch", F.floor(F.col("place") / SEGMENT_TOKENS))
             .join(spans.withColumn("stretch", stretch), "stretch")
             .where("place >= start and place < start + n_tokens")
             .groupBy("part", "segment").agg(F.collect_list("place").alias("places")))
    return (segments.join(found, ["part", "segment"]).select("start", "places", "codes")
            .mapInArrow(pick, "place long, token long"))
