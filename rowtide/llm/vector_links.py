"""Near-duplicate embeddings by an exact range join in metric cells.

On unit vectors, a cosine of at least ``t`` is a distance of at most
``r = sqrt(2 - 2t)``.  Pivots, some of the vectors, part the space into cells:
each vector lives in the cell of its nearest pivot.  By the triangle inequality
a vector ``x`` can only match one that lives in the cell of pivot ``p`` if
``x`` is within ``r`` of the border between its own cell and that one, so it
visits just those cells.  Every cell is then joined by itself: no match is lost,
and none is found twice, because of two cells only the first is visited.

Cells with many vectors are cut into blocks of bounded size.  Equal vectors are
joined as one.  A block reports per vector a number of matches and one link
that keeps its group together, never the list of all pairs.

Defined results: vectors that are null, empty or zero, or hold a null or a
non-finite component, link with nothing; a shorter vector counts as padded with
zeros; rows repeating a ``vec_id`` are one vector, the smallest counts; a null
``vec_id`` gives a row of its own without links; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.blocks import meet
from rowtide.llm.components import component_ids
from rowtide.session import materialize

LEAST_COSINE = 0.95
#: Vectors that a block keeps in memory, on average.
BLOCK_ROWS = 8192
MOST_PIVOTS = 1024
#: Products in single precision are this close to the exact ones; pairs in doubt are computed again.
_DOUBT = 1e-4


def unit_vectors(vectors: list[list | None]) -> list[bytes | None]:
    """Each vector at length 1 as double-precision bytes; None where it has no direction."""
    out = []
    for vector in vectors:
        values = None if vector is None or None in vector else np.asarray(vector, np.float64)
        if values is None or not np.isfinite(values).all() or not values.any():
            out.append(None)
            continue
        values = values / np.abs(values).max()
        out.append((values / np.sqrt(values @ values) + 0.0).tobytes())
    return out


def as_matrix(vectors: list[bytes], width: int = 0) -> np.ndarray:
    """Unit vectors as rows, padded with zeros to the longest or to ``width``."""
    width = max([width, *(len(v) // 8 for v in vectors)])
    return np.frombuffer(b"".join(v.ljust(width * 8, b"\0") for v in vectors), np.float64).reshape(len(vectors), width)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = unit_vectors(batch["embedding"].to_pylist())
        names = [None if u is None else hashlib.blake2b(u.rstrip(b"\0"), digest_size=16).digest() for u in units]
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(names, pa.binary()), pa.array(units, pa.binary())],
                                         names=["vec_id", "name", "unit"])


def reachable_cells(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each vector, and which cells lie within ``radius`` of it (vectors by pivots).

    The way from a vector to the border with another cell is the difference of the squared distances to
    both pivots over twice the distance between them.
    """
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    home = squares.argmin(1)
    apart = np.sqrt(np.maximum((pivots**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * pivots @ pivots.T, 0))
    nearest = squares[np.arange(len(vectors)), home]
    return home, squares - nearest[:, None] <= 2 * (radius + 1e-6) * apart[home] + 1e-9


class _Links:
    """Counts the matches of a block's vectors, and keeps one link from each to its group in the block."""

    def __init__(self, least: float):
        self.least = least

    def settle(self, residents: pa.Table) -> Iterator[pa.RecordBatch]:
        self.ids, self.copies = residents["id"].to_numpy(), residents["copies"].to_numpy()
        self.exact = as_matrix(residents["unit"].to_pylist())
        self.single = self.exact.astype(np.float32)
        self.links, self.root = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))
        for begin in range(0, len(self.ids), 1024):
            own = np.arange(begin, min(begin + 1024, len(self.ids)))
            rows, others = self._matches(self.exact[own], self.single[own], begin)
            rows += begin
            later = others > rows
            rows, others = rows[later], others[later]
            self.links += np.bincount(rows, self.copies[others], len(self.ids)).astype(np.int64)
            self.links += np.bincount(others, self.copies[rows], len(self.ids)).astype(np.int64)
            self._tie(self.root[rows], self.root[others])
        yield from ()

    def visit(self, visitors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for begin in range(0, visitors.num_rows, 1024):
            piece = visitors.slice(begin, 1024)
            ids, copies = piece["id"].to_numpy(), piece["copies"].to_numpy()
            units = as_matrix(piece["unit"].to_pylist(), self.exact.shape[1])
            if units.shape[1] > self.exact.shape[1]:
                wider = ((0, 0), (0, units.shape[1] - self.exact.shape[1]))
                self.exact, self.single = np.pad(self.exact, wider), np.pad(self.single, wider)
            rows, others = self._matches(units, units.astype(np.float32), 0)
            if not len(rows):
                continue
            self.links += np.bincount(others, copies[rows], len(self.ids)).astype(np.int64)
            found = np.bincount(rows, self.copies[others], len(ids)).astype(np.int64)
            first = np.full(len(ids), -1)
            first[rows[::-1]] = others[::-1]
            self._tie(self.root[first[rows]], self.root[others])
            linked = np.flatnonzero(first >= 0)
            yield self._rows(ids[linked], found[linked], self.ids[first[linked]])

    def leave(self) -> Iterator[pa.RecordBatch]:
        linked = np.flatnonzero(self.links > 0)
        yield self._rows(self.ids[linked], self.links[linked], self.ids[self.root[linked]])

    @staticmethod
    def _rows(ids: np.ndarray, links: np.ndarray, peers: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(peers)], names=["id", "links", "peer"])

    def _matches(self, exact: np.ndarray, single: np.ndarray, begin: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the given vectors and of the residents from ``begin`` on that match."""
        near = single @ self.single[begin:].T
        rows, others = np.nonzero(near >= self.least - _DOUBT)
        doubt = np.flatnonzero(np.abs(near[rows, others] - self.least) <= _DOUBT)
        sure = np.ones(len(rows), bool)
        sure[doubt] = np.einsum("ij,ij->i", exact[rows[doubt]], self.exact[begin + others[doubt]]) >= self.least
        return rows[sure], others[sure] + begin

    def _tie(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the groups of ``left`` and ``right``, given by their roots."""
        apart = left != right
        pairs = np.unique(np.stack([left[apart], right[apart]], 1), axis=0)
        if not len(pairs):
            return
        parent: dict[int, int] = {}

        def top(x: int) -> int:
            while (up := parent.get(x, x)) != x:
                parent[x] = parent.get(up, up)
                x = up
            return x

        for a, b in pairs.tolist():
            a, b = top(a), top(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        moved = np.arange(len(self.root))
        for x in list(parent):
            moved[x] = top(x)
        self.root = moved[self.root]


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per ``vec_id``: n_links (other vectors at cosine ``least`` or more), component_id, kept."""
    one_each = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    one_each = one_each.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    units = materialize(one_each.mapInArrow(_units, "vec_id long, name binary, unit binary"), "units")
    classes = materialize(units.where("vec_id is not null and name is not null").groupBy("name").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("unit").alias("unit")), "classes")
    wanted = min(MOST_PIVOTS, -(-classes.count() // block_rows))
    chosen = classes.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(max(1, wanted)).select("unit").toArrow()
    radius = math.sqrt(max(0.0, 2 - 2 * least))
    links = _block_links(classes, as_matrix(chosen["unit"].to_pylist()) if chosen.num_rows else np.zeros((1, 1)),
                         radius, least, block_rows)
    groups = component_ids(links.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.select("name", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
             .select("name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    return units.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("name")).alias("name")).join(named, "name", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"))


def _block_links(classes: DataFrame, pivots: np.ndarray, radius: float, least: float, block_rows: int) -> DataFrame:
    """Match counts and group links that the blocks find: id, links, peer."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = as_matrix(batch["unit"].to_pylist(), pivots.shape[1])
            wide = np.pad(pivots, ((0, 0), (0, matrix.shape[1] - pivots.shape[1])))
            home, near = reachable_cells(matrix, wide, radius)
            cells = pa.array([np.flatnonzero(row[:h + 1]).astype(np.int32) for row, h in zip(near, home, strict=True)],
                             pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["copies"], batch["unit"], pa.array(home.astype(np.int32)), cells],
                names=["id", "copies", "unit", "home", "cells"])

    placed = materialize(classes.select("id", "copies", "unit").mapInArrow(
        place, "id long, copies long, unit binary, home int, cells array<int>"), "cells")
    sizes = np.ones(len(pivots), np.int64)
    for row in placed.groupBy("home").count().collect():  # one row per pivot
        sizes[row["home"]] = -(-row["count"] // block_rows)
    first = np.cumsum(sizes) - sizes
    first_block, blocks = (F.array(*(F.lit(int(x)) for x in values)) for values in (first, sizes))
    own = F.get(first_block, "home") + F.pmod(F.xxhash64("id"), F.get(blocks, "home"))
    visited = F.flatten(F.transform("cells", lambda c: F.sequence(
        F.get(first_block, c), F.get(first_block, c) + F.get(blocks, c) - 1)))
    dealt = placed.withColumn("own", own).select(
        "id", "copies", "unit", "own", F.explode(F.filter(visited, lambda b: b <= F.col("own"))).alias("block"))
    return materialize(meet(dealt.select("id", "copies", "unit", "block", (F.col("block") < F.col("own")).alias("visitor")),
                            lambda: _Links(least), "id long, links long, peer long"), "vector-links")
