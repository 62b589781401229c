"""Exact duplicates of documents by an extendible-hash index in shared files.

Texts are equal if nothing but white space tells them apart.  The index maps the
hash of each normalised text to a bucket:

1. Every task normalises and hashes its texts and merges the equal ones of each
   batch.  What is left, the *entries*, goes to shared files with its text.
2. The directory starts with one bucket for all hashes.  While a bucket holds more
   bytes than its capacity, the directory doubles and the overfull buckets split
   by one more bit.  A bucket that no bit can split, because one text fills
   it, is cut into pages.  The directory is a shared file too; it has a fixed number of
   slots per task, whatever the amount of text.
3. Owner tasks take consecutive buckets of about the same number of bytes.  Entries
   with the same hash are chained, and their bytes are compared.  Pages are merged
   first, and what each leaves meets in the bucket's owner.

No text is held by more than its own chain, and a text with any number of copies
reaches an owner at most once per batch of rows.

Defined results: a null text is an empty one; of equal texts the row with the most
characters before normalising stays, then the smallest ``doc_id``, a null one
last, then the first row; rows that repeat a ``doc_id`` are rows of their own; an
empty table gives an empty result; other columns do not matter.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.words import WHITE_SPACE
from rowtide.session import materialize

#: A bucket's capacity is one task's share of all bytes over this number.
BUCKETS_PER_TASK = 4
#: Further bits of the directory, to split buckets that got more than their share.
SPARE_BITS = 4

_ENTRY = [("row", pa.int64()), ("doc_id", pa.int64()), ("digest", pa.binary()), ("entry", pa.int64()), ("key", pa.int64()),
          ("bytes", pa.int64()), ("rows", pa.int64()), ("keep_chars", pa.int64()), ("keep_id", pa.int64()),
          ("keep_row", pa.int64()), ("text", pa.binary())]
_ENTRY_SCHEMA = ("row long, doc_id long, digest binary, entry long, key long, bytes long, rows long, keep_chars long, keep_id long, "
                 "keep_row long, text binary")
_MERGED = _ENTRY[3:10]
_MERGED_SCHEMA = "entry long, key long, bytes long, rows long, keep_chars long, keep_id long, keep_row long"


def _rank(chars: int, doc_id: int | None, row: int) -> tuple:
    """Sorts first the row that stays."""
    return -chars, doc_id is None, doc_id or 0, row


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the entry it belongs to; the first row of each entry carries the entry itself."""
    for batch in batches:
        found: dict[bytes, int] = {}
        digests, owners, counts, kept, texts = [], [], [], [], []
        rows, names = batch["row"].to_pylist(), batch["doc_id"].to_pylist()
        for row, name, text in zip(rows, names, batch["text"], strict=True):
            raw = text.as_py() or ""
            body = raw.encode().translate(None, WHITE_SPACE)
            at = found.setdefault(body, len(found))
            rank = _rank(len(raw), name, row)
            if at == len(counts):
                digests.append(hashlib.sha256(body).digest())
                counts.append(0)
                kept.append((rank, len(raw), name, row))
                texts.append(len(owners))
            counts[at] += 1
            kept[at] = min(kept[at], (rank, len(raw), name, row))
            owners.append(at)
        first = np.zeros(len(owners), bool)
        first[texts] = True
        place = np.full(len(owners), -1)
        place[texts] = np.arange(len(texts))
        where = pa.array(place, pa.int64(), mask=~first)
        bodies = list(found)
        own = [pa.array(np.frombuffer(b"".join(d[:8] for d in digests), ">i8").astype(np.int64)),
               pa.array([len(b) for b in bodies], pa.int64()), pa.array(counts, pa.int64()),
               *(pa.array([k[i] for k in kept], pa.int64()) for i in (1, 2, 3)), pa.array(bodies, pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(digests, pa.binary()).take(pa.array(owners)),
             batch["row"].take(pa.array(np.array(texts)[owners])), *(column.take(where) for column in own)],
            schema=pa.schema(_ENTRY))


def grow_directory(loads: np.ndarray, capacity: float) -> np.ndarray:
    """Bucket of every slot of the directory, numbered in order; ``loads`` are the bytes that hash to each slot.

    Starts with one bucket and doubles while a bucket is over its capacity and has bits left to split by.
    """
    buckets, bits = np.zeros(1, np.int64), int(math.log2(len(loads)))
    for depth in range(bits):
        held = np.bincount(buckets, loads.reshape(len(buckets), -1).sum(1))
        if not (overfull := held > capacity).any():
            break
        buckets = np.repeat(buckets, 2)
        upper = np.arange(len(buckets)) % 2 == 1
        # the upper half of an overfull bucket becomes a new one
        starts = np.append(True, buckets[1:] != buckets[:-1]) | upper & overfull[buckets]
        buckets = np.cumsum(starts) - 1
    return np.repeat(buckets, len(loads) // len(buckets))


def _directory(entries: DataFrame, tasks: int) -> DataFrame:
    """The directory as a shared file: slot, owner (first task of the slot's bucket), pages."""
    bits = max(1, math.ceil(math.log2(tasks * BUCKETS_PER_TASK))) + SPARE_BITS
    filled = entries.groupBy(_slot(bits)).agg(F.sum("bytes").alias("bytes")).toArrow()
    loads = np.zeros(1 << bits)
    loads[filled["slot"].to_numpy()] = filled["bytes"].to_numpy() + 1.0
    share = max(loads.sum() / tasks, 1.0)
    buckets = grow_directory(loads, share / BUCKETS_PER_TASK)
    held = np.bincount(buckets, loads)
    owner = np.minimum((np.cumsum(held) - held) // share, tasks - 1)
    pages = np.ceil(held / share)
    table = pa.table({"slot": np.arange(1 << bits), "owner": owner[buckets].astype(np.int32),
                      "pages": np.maximum(pages[buckets], 1).astype(np.int32)})
    return materialize(entries.sparkSession.createDataFrame(table), "directory")


def _slot(bits: int):
    return F.shiftrightunsigned("key", 64 - bits).alias("slot")


def _merge(entries: DataFrame, tasks: int, keep_text: bool) -> DataFrame:
    """Owner tasks: entries of equal text get the total of their rows and the row that stays, each entry one row.

    ``keep_text`` leaves one entry of each text with the text, for a further merge.
    """
    fields = pa.schema([*_MERGED, ("into", pa.int64()), ("text", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, chain = None, []  # one [text, entries, rows, rank, what stays] per text with this hash

        def close() -> Iterator[pa.RecordBatch]:
            for text, members, rows, _, stays in chain:
                n = len(members)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(members), *(pa.array([v] * n, pa.int64()) for v in (key, len(text), rows, *stays, members[0])),
                     pa.array([text if keep_text else None] + [None] * (n - 1), pa.binary())], schema=fields)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("entry", "key", "rows", "keep_chars", "keep_id", "keep_row")]
            for entry, its_key, rows, *stays, text in zip(*columns, batch["text"], strict=True):
                if its_key != key:
                    waiting += close()
                    key, chain = its_key, []
                body, rank = text.as_py(), _rank(*stays)
                same = next((c for c in chain if c[0] == body), None)
                if same is None:
                    chain.append([body, [entry], rows, rank, stays])
                    continue
                same[1].append(entry)
                same[2] += rows
                if rank < same[3]:
                    same[3:] = rank, stays
            if waiting:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting = []
        yield from close()

    return entries.repartitionById(tasks, F.col("owner")).sortWithinPartitions("key").mapInArrow(
        run, _MERGED_SCHEMA + ", into long, text binary")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, keep_id (the row that stays), group_size, kept, text_sha256 (of the normalised text)."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.make_valid_utf8("text").alias("text"))
    rows = materialize(texts.mapInArrow(_entries, _ENTRY_SCHEMA), "entries")
    entries = rows.where("text is not null").select(*[name for name, _ in _MERGED], "text")
    directory = _directory(entries, tasks)
    bits = int(math.log2(max(2, directory.count())))
    placed = entries.withColumn("slot", _slot(bits)).join(F.broadcast(directory), "slot")
    members = rows.select("row", "doc_id", "digest", "entry")
    if directory.where("pages > 1").limit(1).count():
        page = F.pmod(F.hash("entry"), F.col("pages"))
        paged = placed.where("pages > 1").withColumn("owner", ((F.col("owner") + page) % tasks).cast("int"))
        merged = materialize(_merge(paged, tasks, keep_text=True), "pages")
        left = merged.where("entry = into").drop("into").withColumn("slot", _slot(bits)).join(F.broadcast(directory), "slot")
        placed = placed.where("pages = 1").unionByName(left.select(placed.columns))
        members = (members.join(merged.select("entry", "into"), "entry", "left")
                   .withColumn("entry", F.coalesce("into", "entry")).drop("into"))
    groups = _merge(placed, tasks, keep_text=False).select("entry", "rows", "keep_id", "keep_row")
    return members.join(groups, "entry").select(
        "doc_id", "keep_id", F.col("rows").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
