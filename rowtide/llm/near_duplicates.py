"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles, each a 64-bit hash.
Min-max hashing keeps both the smallest and the largest shingle under every
random permutation, so one pass of a permutation gives two signature values.
Two sets agree in each value with a chance equal to their similarity (Jaccard).

1. Documents with the same shingle set become one class; the rest of the work
   sees each class once, so thousands of copies cost no more than one.
2. Signatures are cut into bands.  Classes that agree in a whole band are linked
   to the smallest class there, a star and not all pairs.  Links are confirmed
   on the full shingle sets and give first components.
3. Where a band still holds classes of different components, their signatures
   are compared directly, block by block.  Classes that look like one of another
   component meet once more with their full sets, and each reports one link per
   component it belongs with.  So links are found even where the smallest class of a
   band happens to be a stranger, and no list of all pairs is made.

A link goes missing if the pair shares no band, or if step 3 alone can find it and
fewer than half of the 72 signature values agree.  Taking values as independent,
one of the two happens to 3 in a million pairs at the threshold of 0.75, and to 4
in 100 million at 0.80.

Defined results: null and blank texts have an empty set and link with nothing;
a text of fewer than five words is one shingle; rows repeating a document are
each returned; rows that share a ``doc_id`` but not their text are compared each
by its own text; a null ``doc_id`` has no component and is kept; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.blocks import meet
from rowtide.llm.components import component_ids
from rowtide.llm.pieces import forget_pieces
from rowtide.llm.rows import numbered, unused_name, with_values
from rowtide.llm.words import chunks, mix, shingles, word_hashes
from rowtide.session import materialize, temporary_tables

WORDS = 5
#: Least similarity in hundredths.
LEAST_PERCENT = 75
BANDS, BAND_VALUES = 24, 3
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: Signatures agree at least this much before a pair is confirmed on full sets.
LEAST_AGREEMENT = 0.5
#: Signatures that a block keeps in memory, on average.
BLOCK_ROWS = 4096

_random = np.random.Generator(np.random.PCG64(31))
_FACTORS = _random.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)


def shingle_sets(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    found, offsets = shingles(*word_hashes(texts), words)
    return [np.unique(found[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Min-max signature of each non-empty set: minima, then maxima, of the upper 32 bits under each permutation."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), 2 * PERMUTATIONS), np.uint32)
    for k in range(PERMUTATIONS):
        permuted = ((values ^ _SHIFTS[k]) * _FACTORS[k]) >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(permuted, starts)
        out[:, PERMUTATIONS + k] = np.maximum.reduceat(permuted, starts)
    return out


def set_name(s: np.ndarray) -> bytes | None:
    """What tells a shingle set from all others; none for the empty set."""
    return np.array([len(s), mix(s).sum(), mix(s ^ _SHIFTS[0]).sum()], np.uint64).tobytes() if len(s) else None


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, name of the set and signature of every document."""
    forget_pieces()
    for batch in batches:
        done = 0
        for group in chunks(batch["text"]):
            sets = shingle_sets(group)
            full = [s for s in sets if len(s)]
            marks = iter(signatures(full) if full else ())
            signs = [next(marks).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["row"].slice(done, len(group)), batch["doc_id"].slice(done, len(group)),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_name, sets), pa.binary()), pa.array(signs, pa.binary())],
                names=["row", "doc_id", "n_shingles", "name", "signature"])
            done += len(group)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key per band of each signature; a band holds minima or maxima."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, BANDS * BAND_VALUES)
        keys = np.zeros((len(values), BANDS), np.uint64)
        for k in range(BAND_VALUES):
            keys = mix(keys + values[:, k::BAND_VALUES].astype(np.uint64) + np.uint64(1))
        keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))], names=["id", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in chunks(batch["text"]):
            sets = shingle_sets(group)
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_name, sets), pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["name", "shingles"])


class _Alike:
    """Classes of a band whose signature agrees enough with one of another component."""

    def __init__(self, least: float):
        self.least = round(least * BANDS * BAND_VALUES)

    @staticmethod
    def _read(rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        signs = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(-1, BANDS * BAND_VALUES)
        return rows["id"].to_numpy(), rows["component_id"].to_numpy(), signs

    def settle(self, residents: pa.Table) -> Iterator[pa.RecordBatch]:
        self.key = residents["key"][0]
        self.ids, self.components, self.signs = self._read(residents)
        self.found = np.zeros(len(self.ids), bool)
        rest = outside_largest(self.components)
        self.found[rest[self._agreeing(self.components[rest], self.signs[rest])]] = True
        yield from ()

    def visit(self, visitors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, components, signs = self._read(visitors)
        yield self._rows(ids[self._agreeing(components, signs)])

    def leave(self) -> Iterator[pa.RecordBatch]:
        yield self._rows(self.ids[self.found])

    def _rows(self, ids: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([self.key.as_py()] * len(ids), pa.int64()), pa.array(ids, pa.int64())],
                                          names=["key", "id"])

    def _agreeing(self, components: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Which of the given rows agree with a resident; notes those residents."""
        out = np.zeros(len(signs), bool)
        for begin in range(0, len(signs), 512):
            part = slice(begin, begin + 512)
            agree = np.zeros((len(signs[part]), len(self.ids)), np.uint8)
            for k in range(signs.shape[1]):
                agree += signs[part, k, None] == self.signs[:, k]
            fits = (agree >= self.least) & (components[part, None] != self.components)
            out[part] = fits.any(1)
            self.found |= fits.any(0)
        return out


class _Linked:
    """Links between components, from the full sets of a band's classes: one per class and other component."""

    def settle(self, residents: pa.Table) -> Iterator[pa.RecordBatch]:
        self.ids, self.components = residents["id"].to_numpy(), residents["component_id"].to_numpy()
        sets = [s.values.to_numpy() for s in residents["shingles"]]
        self.sizes = np.array([len(s) for s in sets])
        self.known, self.places = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.cumsum(self.sizes) - self.sizes
        for i in outside_largest(self.components):
            yield from self._links(self.ids[i], self.components[i], sets[i])

    def visit(self, visitors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for name, component, shingles in zip(visitors["id"].to_pylist(), visitors["component_id"].to_pylist(),
                                             visitors["shingles"], strict=True):
            yield from self._links(name, component, shingles.values.to_numpy())

    def leave(self) -> Iterator[pa.RecordBatch]:
        yield from ()

    def _links(self, name: int, component: int, shingles: np.ndarray) -> Iterator[pa.RecordBatch]:
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        own = np.zeros(len(self.known), np.int32)
        own[at[self.known[at] == shingles]] = 1
        both = np.add.reduceat(own[self.places], self.starts)
        alike = (100 * both >= LEAST_PERCENT * (self.sizes + len(shingles) - both)) & (self.components != component)
        if alike.any():
            first = np.flatnonzero(alike)[np.unique(self.components[alike], return_index=True)[1]]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), name)), pa.array(self.ids[first])], names=["a", "b"])


def outside_largest(components: np.ndarray) -> np.ndarray:
    """Places outside the most frequent component; of two rows of different components one is always among them."""
    names, where, counts = np.unique(components, return_inverse=True, return_counts=True)
    return np.flatnonzero(where != counts.argmax())


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(left, "a").join(right, "b")
            .where(100 * both >= LEAST_PERCENT * (F.size("left") + F.size("right") - both)).select("a", "b"))


def _band_blocks(rows: DataFrame, details: DataFrame) -> DataFrame:
    """Classes of each band that holds several components, with ``details`` by id, dealt out in blocks."""
    mixed = (rows.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"),
                                     F.count("*").alias("rows")).where("low < high")
             .select("key", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("parts")))
    dealt = (rows.join(mixed, "key").join(details, "id").withColumn("own", F.pmod(F.hash("id"), F.col("parts")))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("own")))))
    return dealt.withColumns({"block": F.shiftrightunsigned(F.xxhash64("key", "part"), 2),
                              "visitor": F.col("part") < F.col("own")}).drop("parts", "own", "part")


def _further_links(shared: DataFrame, classes: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between different components within bands: found by signature, then confirmed on full sets."""
    placed = materialize(shared.join(components, "id", "left").select(
        "key", "id", F.coalesce("component_id", "id").alias("component_id")), "bands")
    alike = meet(_band_blocks(placed, classes.select("id", "signature")), lambda: _Alike(LEAST_AGREEMENT),
                 "key long, id long").distinct()
    alike = materialize(placed.join(alike, ["key", "id"]), "alike")
    return meet(_band_blocks(alike, sets), _Linked, "a long, b long")


def _grouped(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (row, doc_id, text): row, doc_id, n_shingles and ``first``, the doc_id and row that its component keeps.

    A class goes by the number of its first row, as one doc_id may have several texts.
    """
    texts = docs.select("row", F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8("text").alias("text"))
    described = materialize(texts.mapInArrow(
        _described, "row long, doc_id long, n_shingles long, name binary, signature binary"), "signatures")
    # rows without words form a class per doc_id, whose name is shorter than any set's
    described = described.withColumn("name", F.when(F.col("doc_id").isNotNull(), F.coalesce(
        "name", F.col("doc_id").cast("string").cast("binary"))))
    classes = materialize(described.where("name is not null").groupBy("name").agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.min("signature").alias("signature")).select(
        "name", F.col("first.row").alias("id"), F.col("first.doc_id").alias("doc_id"), "signature"), "classes")
    keys = (classes.where("signature is not null").select("id", "signature").mapInArrow(_band_keys, "id long, keys array<long>")
            .select("id", F.explode("keys").alias("key")))
    centres = keys.groupBy("key").agg(F.min("id").alias("centre"), F.count("*").alias("rows")).where("rows > 1")
    shared = materialize(keys.join(centres.select("key", "centre"), "key"), "bands")
    wanted = classes.join(shared.select("id").distinct(), "id", "left_semi").select("id", "name", "doc_id")
    sets = texts.join(wanted.select("doc_id"), "doc_id", "left_semi").select("text").mapInArrow(_sets, "name binary, shingles array<long>")
    sets = materialize(sets.dropDuplicates(["name"]).join(wanted, "name").select("id", "shingles"), "sets")
    stars = materialize(_confirmed(shared.where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")),
                                   sets), "links")
    first = materialize(component_ids(stars), "components")
    rest = materialize(_further_links(shared.select("key", "id"), classes, first, sets), "links")
    joined = component_ids(rest.unionByName(first.select(F.col("id").alias("a"), F.col("component_id").alias("b"))))
    members = materialize(classes.select("id", "doc_id").join(joined, "id"), "components")
    firsts = members.groupBy("component_id").agg(F.min(F.struct("doc_id", F.col("id").alias("row"))).alias("first"))
    named = classes.join(members.join(firsts, "component_id").select("id", "first"), "id", "left").select(
        "name", F.coalesce("first", F.struct("doc_id", F.col("id").alias("row"))).alias("first"))
    return described.join(named, "name", "left").select("row", "doc_id", "n_shingles", "first")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id it is linked to, directly or not), kept."""
    component = F.col("first.doc_id")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    with temporary_tables(docs.sparkSession):
        return materialize(_grouped(rows).select(
            "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")),
            "near-duplicates", lasting=True)


def without_near_duplicates(docs: DataFrame, stored: bool = False) -> DataFrame:
    """One row of ``docs`` for each component, of its smallest id, and all rows without an id.

    ``stored`` is that of :func:`rowtide.llm.rows.numbered`.
    """
    row = unused_name("row", docs.columns)
    rows = numbered(docs, row, stored)
    with temporary_tables(docs.sparkSession):
        groups = _grouped(rows.select(F.col(row).alias("row"), "doc_id", "text"))
        dropped = groups.where("row <> first.row").select("row", F.lit(1).alias("value"))
        marked = with_values(rows, row, dropped, mark := unused_name("dropped", rows.columns))
    return marked.where(F.col(mark) == 0).drop(row, mark)
