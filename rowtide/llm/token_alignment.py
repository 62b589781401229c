"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the
text is cut into groups, and every token of a group is linked with all tokens of the
other side there.  The work on tokens is done on Arrow columns, a batch of documents
at a time:

1. The token lists of a batch are flattened with their parent indices, and running
   sums of token lengths within each document give the byte where each token ends.
2. A hash join of both sides on (document, end) finds the common ends; running sums of
   these number the groups.
3. A second hash join on the group number makes the links, and grouping them counts
   each pair of ids per document.
4. Counts of documents per pair are made per batch and merged by Spark.

Looking up those counts for every link takes two tiers.  A table of the most frequent
pairs, of a fixed largest size, goes to every task; links of all other pairs are
joined by Spark, and none of these pairs is frequent.

Defined results: a text that is null or empty, or that a tokenizer does not give back
byte by byte, has no tokens; strings of special tokens are plain text; rows that repeat
a document count as documents of their own; an empty table gives an empty result;
other columns do not matter.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.pieces import PieceCache, PieceEncoder, byte_letters, forget_pieces, read_tokenizer, split_pieces
from rowtide.llm.words import chunks
from rowtide.session import materialize

#: Pairs whose counts every task gets.
TABLE_PAIRS = 1 << 19
#: Characters of text whose tokens are aligned together.
BATCH_CHARS = 1 << 19
#: Pairs that are looked at together when the stored documents are read again.
BATCH_PAIRS = 1 << 19

_split_spaces = re.compile(" *[^ ]+| +").findall
_SPACE_MARK, _BYTE_PIECE = "▁", re.compile("<0x([0-9A-F]{2})>")

_DOCUMENT = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "pairs array<long>, times array<int>")


class Side:
    """One tokenizer: encodes pieces of text, and knows the bytes of its tokens."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self.split, self.tokens = split, tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))

        def checked(pieces: list[str]) -> list[bytes | None]:
            found = zip(pieces, encode(pieces), strict=True)
            return [np.array(ids, "<u4").tobytes() if b"".join(map(tokens.__getitem__, ids)) == piece.encode() else None
                    for piece, ids in found]

        self.cache = PieceCache(checked)

    def ids(self, text: str) -> bytes | None:
        """Token ids of the text; none if they do not give the text back."""
        found = self.cache.look_up(self.split(text))
        return None if None in found else b"".join(found)


@functools.lru_cache(maxsize=2)
def byte_level_side(definition: str) -> Side:
    """A byte-level tokenizer of the tokenizers library; encodes words with the space before them."""
    encoder = PieceEncoder(definition, special_as_text=True)
    values = {letter: b for b, letter in byte_letters().items()}
    names = [encoder.tokenizer.id_to_token(i) or "" for i in range(encoder.tokenizer.get_vocab_size())]
    tokens = [bytes(values[c] for c in name) if all(c in values for c in name) else name.encode() for name in names]
    return Side(split_pieces, encoder.encode, tokens)


@functools.lru_cache(maxsize=2)
def piece_side(model: bytes) -> Side:
    """A sentencepiece model that puts a space before each text and joins no letter with a space after it."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(_SPACE_MARK in name.lstrip(_SPACE_MARK) for name in names):
        raise ValueError("this model has pieces that run over the end of a word")
    tokens = [bytes.fromhex(found[1]) if (found := _BYTE_PIECE.fullmatch(name)) else name.replace(_SPACE_MARK, " ").encode()
              for name in names]
    lone_space = [processor.piece_to_id(_SPACE_MARK)]  # the model adds no space to an empty text

    def encode(found: list[str]) -> list[list[int]]:
        return [ids or lone_space for ids in processor.encode([piece[1:] for piece in found], num_threads=1)]

    return Side(_split_spaces, encode, tokens)


def _running(values: np.ndarray | pa.Array) -> np.ndarray:
    return pc.cumulative_sum(pa.array(values, pa.int64())).to_numpy()


class _Tokens:
    """The tokens of one side of a batch, flattened."""

    def __init__(self, documents: list[bytes], sizes: np.ndarray):
        offsets = np.append(0, np.cumsum([len(d) // 4 for d in documents])).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(documents), "<u4").astype(np.int64)))
        self.offsets, self.ids = offsets, pc.list_flatten(lists)
        self.document = pc.list_parent_indices(lists).to_numpy()
        lengths = pc.take(pa.array(sizes), self.ids)
        ends = np.append(0, _running(lengths))
        # within a document: its own start taken off the running sum
        self.end = ends[1:] - ends[offsets[:-1]][self.document]
        self.keys = pa.array((self.document << 40) + self.end)

    def number_groups(self, common: np.ndarray) -> None:
        """``common`` are the places of tokens that end where one of the other side ends too."""
        self.closes = np.zeros(len(self.ids), np.int64)
        self.closes[common] = 1
        self.group = _running(self.closes) - self.closes


def _group_texts(a: _Tokens, b: _Tokens, labels: pa.Array, b_first: int) -> list[bytes]:
    """Per document its groups in writing, as ``a1,a2|b1;a3|b2``.

    ``labels`` holds every id of each side twice, with the mark that follows it inside and at the end of a group.
    """
    a_before, b_before = (np.append(0, np.cumsum(np.bincount(s.group, minlength=a.closes.sum()))) for s in (a, b))
    out = np.empty(len(a.ids) + len(b.ids), np.int64)
    out[np.arange(len(a.ids)) + b_before[a.group]] = 2 * a.ids.to_numpy() + a.closes
    out[np.arange(len(b.ids)) + a_before[b.group + 1]] = b_first + 2 * b.ids.to_numpy() + b.closes
    written = labels.take(pa.array(out))
    ends = np.frombuffer(written.buffers()[1], np.int64)[(a.offsets + b.offsets).astype(np.int64)].tolist()
    data = memoryview(written.buffers()[2] or b"")
    return [bytes(data[begin:end - 1]) if end > begin else b"" for begin, end in zip(ends, ends[1:], strict=False)]


def _labels(a_size: int, b_size: int) -> pa.Array:
    marks = [f"{i}{mark}" for size, pair in ((a_size, ",|"), (b_size, ",;")) for i in range(size) for mark in pair]
    return pa.array([m.encode() for m in marks], pa.large_binary())


def _align(a: Side, b: Side, labels: pa.Array, rows: pa.Array, names: pa.Array, texts: list[str]) -> pa.RecordBatch:
    found = [(a.ids(f" {text}"), b.ids(f" {text}")) if text else (b"", b"") for text in texts]
    found = [(b"", b"") if None in pair else pair for pair in found]
    left, right = _Tokens([x for x, _ in found], a.sizes), _Tokens([y for _, y in found], b.sizes)
    common = (pa.table({"key": left.keys, "a": np.arange(len(left.ids))})
              .join(pa.table({"key": right.keys, "b": np.arange(len(right.ids))}), "key", join_type="inner", use_threads=False))
    left.number_groups(common["a"].to_numpy())
    right.number_groups(common["b"].to_numpy())
    links = (pa.table({"group": left.group, "document": left.document, "a": left.ids})
             .join(pa.table({"group": right.group, "b": right.ids}), "group", join_type="inner", use_threads=False))
    pair = pc.add(pc.shift_left(links["a"], 32), links["b"])
    times = (pa.table({"document": links["document"], "pair": pair}).group_by(["document", "pair"], use_threads=False)
             .aggregate([([], "count_all")]).sort_by([("document", "ascending"), ("pair", "ascending")]))
    documents, repeats = times["document"].to_numpy(), times["count_all"].to_numpy()
    offsets = np.searchsorted(documents, np.arange(len(texts) + 1))
    n_links = np.diff(np.append(0, np.cumsum(repeats))[offsets])
    places = pa.array(offsets, pa.int32())
    digests = [hashlib.sha256(t).hexdigest() if t else "" for t in _group_texts(left, right, labels, 2 * len(a.tokens))]
    groups = np.diff(np.append(0, np.cumsum(left.closes))[left.offsets])
    # pairs are stored as steps from one to the next, which compress better
    steps = np.diff(times["pair"].to_numpy(), prepend=0)
    starts = offsets[:-1][np.diff(offsets) > 0]
    steps[starts] = times["pair"].to_numpy()[starts]
    return pa.RecordBatch.from_arrays(
        [rows, names, *(pa.array(v, pa.int64()) for v in (np.diff(left.offsets), np.diff(right.offsets), groups, n_links)),
         pa.array(digests, pa.string()), pa.ListArray.from_arrays(places, pa.array(steps)),
         pa.ListArray.from_arrays(places, pa.array(repeats, pa.int32()))],
        names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def _pairs(column: pa.Array) -> np.ndarray:
    """The pairs of all rows from their stored steps."""
    steps, offsets = column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()
    sums = np.cumsum(steps)
    before = np.append(0, sums)[offsets[:-1]]
    return sums - np.repeat(before, np.diff(offsets))


def _parts(batches: Iterator[pa.RecordBatch], most: int = BATCH_PAIRS) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``most`` pairs, or of one document that has more."""
    for batch in batches:
        offsets, begin = batch["pairs"].offsets.to_numpy(), 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(offsets, int(offsets[begin]) + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def aligned_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per row of ``docs`` its tokens, groups and distinct pairs, written once to shared files.

    ``byte_level`` and ``pieces`` are the paths of a tokenizers and a sentencepiece file.
    """
    definition = read_tokenizer(byte_level)
    with open(pieces, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_side(definition), piece_side(model)
        labels = _labels(len(a.tokens), len(b.tokens))
        for batch in batches:
            done = 0
            for group in chunks(batch["text"], BATCH_CHARS):
                yield _align(a, b, labels, batch["row"].slice(done, len(group)), batch["doc_id"].slice(done, len(group)),
                             [text or "" for text in group])
                done += len(group)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.make_valid_utf8("text").alias("text"))
    return materialize(texts.mapInArrow(run, _DOCUMENT), "aligned")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair linked: pair, n, and ``best``: no other pair of its first id has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        for batch in _parts(batches):
            counted = pa.table({"pair": _pairs(batch["pairs"])}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counted.select(["pair", "count_all"]).rename_columns(["pair", "n"]).to_batches()

    counts = materialize(aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))  # one row per id of a vocabulary
    return counts.join(F.broadcast(most), F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, size: int) -> tuple[int, pa.Table]:
    """The least count from which all pairs fit a table of ``size``, and that table by pair."""
    step = F.floor(F.log2("n") * 8)  # counts in steps of 9%, so that few rows say how many pairs have which count
    steps = sorted(counts.groupBy(step.alias("step")).agg(F.min("n").alias("least"), F.count("*").alias("pairs")).collect(), reverse=True)
    least, held = 1 << 62, 0
    for row in steps:
        held += row["pairs"]
        if held > size:
            break
        least = row["least"]
    return least, counts.where(F.col("n") >= least).toArrow().sort_by("pair")


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``n_best`` are the links whose pair is linked in as many documents as any pair of its first id;
    ``count_sum`` adds up, over all links, how many documents hold the pair linked.
    """
    aligned = aligned_documents(docs, byte_level, pieces)
    counts = materialize(pair_counts(aligned), "counts")
    least, table = _frequent(counts, table_pairs)
    known = docs.sparkSession.sparkContext.broadcast(
        tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        keys, numbers, best = known.value
        for batch in _parts(batches):
            pairs, times = _pairs(batch["pairs"]), batch["times"].flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            hit = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            offsets = batch["pairs"].offsets.to_numpy() - batch["pairs"].offsets[0].as_py()
            sums = []
            for values in (numbers, best):
                worth = np.zeros(len(pairs), np.int64)
                worth[hit] = values[at[hit]] * times[hit]
                sums.append(pa.array(np.diff(np.append(0, np.cumsum(worth))[offsets])))
            rest = np.append(0, np.cumsum(~hit))[offsets].astype(np.int32)
            left = [pa.ListArray.from_arrays(pa.array(rest), pa.array(v[~hit])) for v in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch["row"], *sums, *left], names=["row", "count_sum", "n_best", "pairs", "times"])

    looked_up = materialize(aligned.select("row", "pairs", "times").mapInArrow(
        run, "row long, count_sum long, n_best long, pairs array<long>, times array<long>"), "looked-up")
    others = looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    others = (others.join(counts.where(F.col("n") < least), F.col("pairs") == F.col("pair")).groupBy("row")
              .agg(F.sum(F.col("n") * F.col("times")).alias("more_sum"), F.sum(F.col("best").cast("long") * F.col("times")).alias("more_best")))
    return (aligned.drop("pairs", "times").join(looked_up.select("row", "count_sum", "n_best"), "row").join(others, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256"))
