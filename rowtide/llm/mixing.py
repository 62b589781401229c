"""Mixing of sources to target weights by pivotal dependent rounding.

A mix takes each document a whole number of times, so that the words taken from
every source come to the source's target.  Each document should on average be
taken ``target / source size`` times.  The whole part of that number is certain.
The fractions are rounded in pairs: two documents trade word mass at random,
leaving the mass of the pair unchanged, until one of them is certain to be taken
once more or not; the other meets the next document.  Each block of documents
ends with at most one open document, and the open documents of blocks meet in
ever larger blocks until one per source is left, which is rounded by its own
fraction.  That document may be large, so each source's words are then settled: a few
smaller documents, drawn at random within each class of sizes, are taken more or less
often, the largest that fit first, until what the source misses is smaller than
any document left to draw.

Blocks hold a bounded number of documents whatever their source, so a source
with a third of all documents is spread over many tasks.  Random choices depend
on ids and the seed only, so reruns agree.

Defined results: a null or blank text has size 0 and is taken 0 words; a null
source is a source of its own, last in order; repeated rows are documents of
their own; an empty table gives an empty mix.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.rows import numbered, unused_name, with_values
from rowtide.llm.words import WORD_PATTERN
from rowtide.session import materialize, temporary_tables

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No document is taken more often than this.
MOST_COPIES = 3
#: Documents of a source that one task rounds together, on average.
BLOCK_ROWS = 1 << 14
#: Open documents of so many blocks meet in the next round.
FAN_IN = 32
#: Documents of each source and class of sizes (powers of two) that can settle what the source misses.
SETTLING_ROWS = 64

_COLUMNS = ["row", "doc_id", "source", "size", "source_size", "target", "copies", "open", "block"]
_SCHEMA = "row long, doc_id long, source string, size long, source_size long, target double, copies int, open double, block long"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target of each source, from columns ``source`` and ``size``: source, source_size, target.

    The total of all sizes is shared by weight.  A source stops at ``most`` times its size and the
    rest share the excess by weight.  Sources sorted by limit per weight reach their limits in that
    order, so running sums find where sharing ends.  The unpartitioned windows hold one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    found = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("weight", weight)
             .withColumn("limit_per_weight", most * F.col("source_size") / F.col("weight"))
             .withColumn("left", F.sum("source_size").over(everything)
                         - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             .withColumn("level", F.col("left") / F.greatest(
                 F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
                 F.lit(min(weights)))))
    level = F.min(F.when(F.col("limit_per_weight") >= F.col("level"),
                        F.struct("limit_per_weight", (-F.col("level")).alias("minus_level")))).over(everything)["minus_level"]
    return found.select("source", "source_size", F.least(
        (most * F.col("source_size")).cast("double"), F.coalesce(-level, F.lit(0.0)) * F.col("weight")).alias("target"))


def round_pairs(sizes: np.ndarray, fractions: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round fractions to 0 or 1 in pairs, keeping the sum of ``sizes * fractions``.

    Returns the fractions and the place of the one that stays open, or -1.
    """
    out, held = fractions.copy(), -1
    draws = random.random(len(out))
    for i, draw in enumerate(draws):
        if not 0 < out[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b, size_a, size_b = out[held], out[i], sizes[held], sizes[i]
        up, down = min(size_a * (1 - a), size_b * b), min(size_a * a, size_b * (1 - b))
        if draw * (up + down) < down:  # mass moves to the held document
            filled, emptied = size_a * (1 - a) <= size_b * b, size_a * (1 - a) >= size_b * b
            out[held], out[i] = 1.0 if filled else a + up / size_a, 0.0 if emptied else b - up / size_b
        else:
            emptied, filled = size_a * a <= size_b * (1 - b), size_a * a >= size_b * (1 - b)
            out[held], out[i] = 0.0 if emptied else a - down / size_a, 1.0 if filled else b + down / size_b
        if not 0 < out[held] < 1:
            held = i if 0 < out[i] < 1 else -1
    return out, held


def _rounded(seed: int, last: bool):
    """Round one block's open documents; in the last round nothing stays open."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending"), ("row", "ascending")])
        source, block = table["source"][0].as_py(), table["block"][0].as_py()
        name = f"{seed} {block} {last} {source!r}".encode()
        random = np.random.default_rng([zlib.crc32(name), zlib.adler32(name)])
        fractions, held = round_pairs(table["size"].to_numpy(), table["open"].to_numpy(), random)
        if last and held >= 0:
            fractions[held] = float(random.random() < fractions[held])
            held = -1
        is_open = np.arange(len(fractions)) == held
        copies = table["copies"].to_numpy() + np.where(is_open, 0, np.round(fractions)).astype(np.int32)
        out = table.set_column(table.schema.get_field_index("copies"), "copies", pa.array(copies, pa.int32()))
        return out.set_column(out.schema.get_field_index("open"), "open", pa.array(np.where(is_open, fractions, 0.0)))

    return run


def _settle(table: pa.Table) -> pa.Table:
    """Choose documents of one source to take more or less often, so that it meets its target.

    All documents get one copy more, or less, before any gets a second.
    """
    table = table.sort_by([("size", "descending"), ("draw", "ascending"), ("row", "ascending")])
    missing, sizes, room = table["missing"][0].as_py(), table["size"].to_pylist(), table["room"].to_pylist()
    left, changes = abs(missing), [0] * len(sizes)
    for time in range(max(room)):
        for i, size in enumerate(sizes):
            if room[i] > time and size <= left:
                left -= size
                changes[i] += 1
    last = min((i for i in range(len(sizes)) if room[i] > changes[i]), key=lambda i: abs(left - sizes[i]), default=None)
    if last is not None and abs(left - sizes[last]) < left:
        changes[last] += 1
    return pa.table({"row": table["row"], "change": pa.array([c if missing > 0 else -c for c in changes], pa.int32())})


def _settled(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """Correct the copies of a few documents, so that every source comes as near to its target as they allow."""
    rows = materialize(rows, "mix-rounded")
    missing = rows.groupBy("source").agg((F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("missing"))
    fits = (F.col("size") > 0) & (F.col("size") < 2 * F.abs("missing"))
    room = F.when(F.col("missing") > 0, most - F.col("copies")).otherwise(F.col("copies"))
    size_class = F.floor(F.log2("size"))
    some = Window.partitionBy("source", "class").orderBy("draw", "doc_id", "row")
    drawn = (rows.join(F.broadcast(missing.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
             .where(fits & (room > 0))
             .select("row", "doc_id", "source", "size", "missing", room.alias("room"), size_class.alias("class"),
                     F.xxhash64(F.lit(seed), "doc_id", "size").alias("draw"))
             .withColumn("place", F.row_number().over(some)).where(F.col("place") <= SETTLING_ROWS))
    changes = drawn.drop("doc_id", "class", "place").groupBy("source").applyInArrow(_settle, "row long, change int")
    return (rows.join(changes, "row", "left")
            .withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 5,
                block_rows: int = BLOCK_ROWS, row_column: str | None = None) -> DataFrame:
    """How often a mix takes each document: doc_id, source, size, source_size, target, copies.

    ``docs`` needs doc_id, source and text.  The text is read once, to count its words.  ``row_column``
    names a column of row numbers to keep, which tells rows apart that have no id or share one.
    """
    row = F.col(row_column) if row_column else F.monotonically_increasing_id()
    sizes = materialize(docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                                    F.col("source").cast("string").alias("source"),
                                    word_count(F.make_valid_utf8("text")).alias("size")), "mix-sizes")
    blocks = max(1, -(-sizes.count() // block_rows))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of")
    often = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("often", F.when(F.col("size") > 0, often).otherwise(0.0))
            .withColumn("copies", F.floor("often").cast("int"))
            .withColumn("open", F.col("often") - F.floor("often"))
            .withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.lit(blocks))))
    done = []
    while True:
        last = blocks == 1
        step = rows.select(_COLUMNS).groupBy("source", "block").applyInArrow(_rounded(seed, last), _SCHEMA)
        step = materialize(step, "mix-round")
        done.append(step.where("open = 0"))
        if last:
            break
        blocks = -(-blocks // FAN_IN)
        rows = step.where("open > 0").withColumn("block", F.pmod("block", F.lit(blocks)))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    out = _settled(out.drop("open", "block"), most, seed)
    return out.withColumnRenamed("row", row_column) if row_column else out.drop("row")


def mixed_documents(docs: DataFrame, stored: bool = False, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as the mix takes it.

    Rows are numbered, so that those without an id, or with the same one, are taken by their own count.
    ``stored`` is that of :func:`rowtide.llm.rows.numbered`.
    """
    row, times = unused_name("row", docs.columns), unused_name("times", docs.columns)
    rows = numbered(docs, row, stored)
    with temporary_tables(docs.sparkSession):
        mix = mix_sources(rows.select("doc_id", "source", "text", row), row_column=row, **options)
        taken = with_values(rows, row, mix.where("copies > 0").select(F.col(row).alias("row"), F.col("copies").alias("value")), times)
    return taken.where(F.col(times) > 0).withColumn(times, F.explode(F.sequence(F.lit(1), times))).drop(row, times)
