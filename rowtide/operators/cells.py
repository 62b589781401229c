"""Wide-row cells: expanding changes into cell writes and folding them into state.

A soft-deleting wide-row table keeps one column family of text cells per row
key plus the delete flag cell ``EXTEND_DEL_FLAG`` ('0' live, '1' deleted).

=====  =========  ================================================================
Op     Image      Cell writes
=====  =========  ================================================================
I      after      flag '0', then every image field (an image's own flag wins)
U      after      every image field; the flag is left alone
D      before     flag '1' only; data cells stay
=====  =========  ================================================================

State is the latest write per cell, not the latest message per key: an update
after a delete changes cells and the row stays deleted until an insert, an
update to an unseen key makes a row without a flag, and cells an insert's
image lacks survive.  Because the fold keeps the write with the greatest
``seq``, it does not depend on input order, batch boundaries or replays, so
the same fold serves as the reader of per-batch cell folders and as their
compaction job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.keys import salted_row_key
from rowtide.functions.values import blank_to_sentinel

DELETE_FLAG = "EXTEND_DEL_FLAG"
LIVE = "0"
DELETED = "1"
DEFAULT_FAMILY = "info"

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "seq"]
CELL_KEY = ["row_key", "family", "qualifier"]


def normalized_image(image_col: str = "image"):
    """Every image value with null, empty and blank text replaced by the null marker."""
    return F.transform_values(F.col(image_col), lambda _k, v: blank_to_sentinel(v))


def cell_mutations(changes: DataFrame, family: str = DEFAULT_FAMILY, keep: list[str] | None = None) -> DataFrame:
    """Expand accepted changes (op, pos, image, key_text) into cell writes.

    One row per cell write: (row_key, family, qualifier, value, seq), with
    seq the change's log position.  A change is keyed by its image only, so a
    primary-key change writes the new row and leaves the old one untouched.
    ``keep`` columns of the change are carried onto its cells.
    """
    image = normalized_image()
    flag = F.lit(DELETE_FLAG)
    insert_cells = F.when(F.map_contains_key(image, flag), image).otherwise(
        F.map_concat(F.create_map(flag, F.lit(LIVE)), image)
    )
    writes = (
        F.when(F.col("op") == F.lit("I"), insert_cells)
        .when(F.col("op") == F.lit("D"), F.create_map(flag, F.lit(DELETED)))
        .otherwise(image)
    )
    return changes.select(
        *(keep or []),
        salted_row_key(F.col("key_text")).alias("row_key"),
        F.lit(family).alias("family"),
        F.explode(writes).alias("qualifier", "value"),
        F.col("pos").alias("seq"),
    )


def fold_cells(cells: DataFrame, extra: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Latest write per (row_key, family, qualifier), comparing ``seq`` as text.

    Plans as a partial aggregation before the shuffle and a final one after,
    so a hot row key is collapsed on the map side.  ``extra`` columns travel
    with the winning value; ``by`` columns fold separately (e.g. per batch).
    """
    extra, by = extra or [], by or []
    winner = F.max_by(F.struct("value", *extra), F.col("seq"))
    folded = cells.groupBy(*by, *CELL_KEY).agg(winner.alias("_w"), F.max("seq").alias("seq"))
    return folded.select(*by, *CELL_KEY, "_w.value", *[f"_w.{c}" for c in extra], "seq")


def state_at_position(changes: DataFrame, position: str, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Current cells as they stood once every change up to log position ``position`` was applied.

    Positions compare as text; the filter sits before the expansion into
    cells, so later changes are never expanded.
    """
    return fold_cells(cell_mutations(changes.where(F.col("pos") <= F.lit(position)), family))


def erasures(state: DataFrame, position: str) -> DataFrame:
    """Rows soft-deleted before log position ``position`` that still hold data, and the position up to which it is to go.

    That position (``upto``) is the row's last write so far, so it covers updates made after the delete.
    """
    is_flag = F.col("qualifier") == F.lit(DELETE_FLAG)
    rows = state.groupBy("row_key").agg(
        F.max(F.when(is_flag, F.struct("value", "seq"))).alias("_flag"), F.max("seq").alias("upto"),
        F.bool_or(~is_flag).alias("_has_data"))
    deleted = (F.col("_flag.value") == F.lit(DELETED)) & (F.col("_flag.seq") < F.lit(position))
    return rows.where(deleted & F.col("_has_data")).select("row_key", "upto")


def without_erased(cells: DataFrame, erased: DataFrame) -> DataFrame:
    """Cell writes less the data of :func:`erasures`; flags stay, so that a later update does not make a row look live."""
    gone = erased.groupBy(F.col("row_key").alias("_erased")).agg(F.max("upto").alias("_upto"))
    return cells.join(gone, (F.col("row_key") == F.col("_erased")) & (F.col("seq") <= F.col("_upto"))
                      & (F.col("qualifier") != F.lit(DELETE_FLAG)), "left_anti")


def wide_row_view(state: DataFrame) -> DataFrame:
    """One row per row key: its cells as a map, their count, the flag and liveness.

    A row is live when it has no flag cell or the flag is '0'.
    """
    rows = state.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )
    flag = F.try_element_at(F.col("cells"), F.lit(DELETE_FLAG))
    return rows.select(
        "row_key",
        "cells",
        F.size("cells").cast("int").alias("cell_count"),
        flag.alias("flag"),
        (flag.isNull() | (flag == F.lit(LIVE))).alias("live"),
    )
