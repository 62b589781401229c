"""Periods in which tracked cells of a wide row kept their values.

A row's changes are taken in log order.  After each one the row has a state:
the current value of every tracked cell, and whether the row is live.
Successive changes that leave the same state form one period.

One row key may take a large share of all changes, so no task handles a whole
key.  Changes are cut into *slices* by the first characters of their position.
Slices keep the order of positions, whatever these look like.  What a slice
needs from its neighbours (the state it starts from, how many changes came
before, where the next period starts) is worked out on one summary row per key
and slice, and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.operators.cells import DELETE_FLAG, LIVE
from rowtide.session import materialize

SLICE_CHARACTERS = 8  # of a 20-digit log position: slices of about three hours

SLICE = ["row_key", "_slice"]


def _within() -> WindowSpec:
    """A slice's changes in order."""
    return Window.partitionBy(*SLICE).orderBy("seq")


def _across() -> WindowSpec:
    """A row key's slices in order."""
    return Window.partitionBy("row_key").orderBy("_slice")


def _changes(cells: DataFrame, qualifiers: Sequence[str], slice_characters: int) -> DataFrame:
    """One row per row key and position, with what the change wrote to ``qualifiers`` (null: nothing) as ``_c0``, ..."""
    written = [F.max(F.when(F.col("qualifier") == F.lit(q), F.col("value"))).alias(f"_c{i}") for i, q in enumerate(qualifiers)]
    return cells.groupBy("row_key", "seq").agg(*written).withColumn("_slice", F.substring("seq", 1, slice_characters))


def _state(values: Sequence[Column], tracked: Sequence[str]) -> Column:
    """The tracked values and liveness, from the values of the tracked cells and then the flag."""
    live = F.coalesce(values[-1] == F.lit(LIVE), F.lit(True))
    return F.struct(*[v.alias(c) for v, c in zip(values, tracked)], live.alias("live"))


def _period_starts(changes: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """The changes after which a row's state differs from before, numbered among all changes of the row."""
    written = [f"_c{i}" for i in range(len(tracked) + 1)]
    earlier = _across().rowsBetween(Window.unboundedPreceding, -1)
    summary = changes.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("_n"), *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in written])
    before = summary.select(
        *SLICE, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("row_key")).alias("_total"),
        *[F.last(c, ignorenulls=True).over(earlier).alias(f"_from{c}") for c in written])

    carried = [F.col(f"_from{c}") for c in written]
    current = [F.coalesce(F.last(c, ignorenulls=True).over(_within()), start) for c, start in zip(written, carried)]
    numbered = changes.join(before, SLICE).select(
        *SLICE, "seq", "_total", (F.col("_before") + F.row_number().over(_within())).alias("_number"),
        _state(current, tracked).alias("_state"),
        F.when(F.col("_before") > 0, _state(carried, tracked)).alias("_carried"))
    previous = F.coalesce(F.lag("_state").over(_within()), F.col("_carried"))
    return numbered.withColumn("_previous", previous).where(~F.col("_previous").eqNullSafe(F.col("_state"))).select(
        *SLICE, "seq", "_total", "_number", "_state")


def attribute_periods(cells: DataFrame, tracked: Sequence[str], slice_characters: int = SLICE_CHARACTERS) -> DataFrame:
    """Periods of equal state per row key, from its cell writes (row_key, qualifier, value, seq).

    Returns row_key, valid_from (position of the period's first change), valid_to (start of the
    next period, null for the latest), the ``tracked`` cells as stored (null until
    written), live, and changes, the number of changes in the period.  A state that
    comes back later starts a new period.  Writes of one row key and position count
    as one change, so replays and the order of the input do not matter.
    """
    changes = materialize(_changes(cells, [*tracked, DELETE_FLAG], slice_characters), "row-changes")
    starts = materialize(_period_starts(changes, tracked), "period-starts")
    start = F.struct("seq", "_number")
    following = starts.groupBy(*SLICE).agg(F.min(start).alias("_first")).select(
        *SLICE, F.lead("_first").over(_across()).alias("_following"))
    closed = starts.join(following, SLICE).withColumn("_next", F.coalesce(F.lead(start).over(_within()), F.col("_following")))
    return closed.select(
        "row_key", F.col("seq").alias("valid_from"), F.col("_next.seq").alias("valid_to"), "_state.*",
        (F.coalesce(F.col("_next._number"), F.col("_total") + 1) - F.col("_number")).alias("changes"))
