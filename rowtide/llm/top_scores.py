"""Exact top-k search by inner product with Fagin's threshold algorithm.

For every dimension a list holds the candidates in order of their component.  A
query walks all lists at once, each from the end that scores higher for it, and
scores the candidates it meets in full.  A candidate not met yet cannot score
more than the components at the current depth do together.  When this bound is
below the k-th best score so far, the search ends; at equality it goes on, since
a tie may go to a smaller id.

Candidates are dealt out in shards of bounded size, each with its own lists, and
all queries are streamed past each shard.  The best of the shards are ranked at
the end.

Defined results: vectors that are null, or hold a null component, take no part;
shorter vectors count as padded with zeros; rows repeating a ``vec_id`` are one
vector, the smallest counts; with fewer than k candidates a query gets them all;
empty tables give an empty result.  Components must be whole numbers, and
products exact in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.blocks import meet

#: Candidates of a shard, on average.
SHARD_ROWS = 1 << 14
#: Entries of each list that a query reads first; then it doubles its depth.
FIRST_DEPTH = 32


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    rows = [v.values.to_numpy() for v in vectors]
    width = max([width, *map(len, rows)])
    return np.array([np.pad(r, (0, width - len(r))) for r in rows], np.int64).reshape(len(rows), width)


class SortedLists:
    """Candidates with one sorted list per dimension; ``ids`` ascend."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32)
        self.largest = float(np.abs(self.vectors).max(initial=0))

    def best(self, query: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates but ``own_id``, best first, ties to smaller ids."""
        size, used = len(self.ids), np.flatnonzero(query)
        # products of floats are exact, and faster, while they stay below 2**53
        exact = np.abs(query).sum(dtype=float) * self.largest < 2**53
        vectors = self._floats if exact else self.vectors
        weights = query.astype(vectors.dtype)
        seen = self.ids == own_id
        places, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
        rising, up = self.rising[used], query[used] > 0
        done, depth = 0, min(FIRST_DEPTH, size)
        while True:
            met = np.zeros(size, bool)
            if len(used):
                met[rising[~up, done:depth]] = True
                met[rising[up, size - depth:size - done]] = True
            if depth == size:
                met[:] = True
            fresh = np.flatnonzero(met & ~seen)
            seen |= met
            places, scores = np.append(places, fresh), np.append(scores, vectors[fresh] @ weights)
            first = np.lexsort((places, -scores))[:k]
            places, scores = places[first], scores[first]
            if depth == size:
                break
            edge = np.where(up, rising[:, size - depth], rising[:, depth - 1])
            if len(scores) == k and scores[-1] > self.vectors[edge, used] @ query[used]:
                break
            done, depth = depth, min(2 * depth, size)
        return self.ids[places], scores.astype(np.int64)

    @property
    def _floats(self) -> np.ndarray:
        if not hasattr(self, "_as_floats"):
            self._as_floats = self.vectors.astype(np.float64)
        return self._as_floats


class _Shard:
    def __init__(self, k: int):
        self.k = k

    def settle(self, residents: pa.Table) -> Iterator[pa.RecordBatch]:
        self.lists = SortedLists(residents["vec_id"].to_numpy(), _matrix(residents["vector"]))
        yield from ()

    def visit(self, visitors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        width = self.lists.vectors.shape[1]
        queries, found = _matrix(visitors["vector"], width)[:, :width], []
        for own_id, query in zip(visitors["vec_id"].to_pylist(), queries, strict=True):
            ids, scores = self.lists.best(query, self.k, own_id)
            found.append((np.full(len(ids), own_id), ids, scores))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                         names=["query_id", "vec_id", "score"])

    def leave(self) -> Iterator[pa.RecordBatch]:
        yield from ()


def top_products(queries: DataFrame, candidates: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k candidates with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` (long) and ``vector`` (whole numbers).  A query is never its own result.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
        rows = rows.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("vector").alias("vector"))
        return rows.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))

    shards = max(1, -(-candidates.count() // shard_rows))
    dealt = usable(candidates).select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("block"),
                                      F.lit(False).alias("visitor"))
    asked = usable(queries).select("vec_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias(
        "block"), F.lit(True).alias("visitor"))
    found = meet(dealt.unionByName(asked), lambda: _Shard(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
