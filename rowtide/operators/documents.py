"""Search documents: index actions, their replay into documents, and orphan updates.

An insert becomes an ``index`` action that replaces the whole document with
the flag '0' and every listed field (a missing one as the null marker).  An
update becomes an ``update`` action that patches the listed fields present in
its image; a delete becomes an ``update`` that sets only the flag to '1'.
An update that reaches no document is refused by the index: an orphan.

Unlike the wide row, an insert resets every listed field, so documents cannot
be derived from the wide-row state.  But since an ``index`` sets every field,
the latest action that sets a field is never older than the last ``index``;
each field of an existing document is therefore simply the value of the
latest action that sets it.  That makes the replay one aggregation per id,
partially combined before the shuffle, instead of an ordered per-id loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.keys import salted_row_key
from rowtide.functions.values import NULL_MARKER, blank_to_sentinel
from rowtide.operators.cells import DELETE_FLAG, DELETED, LIVE
from rowtide.session import materialize

INDEX = "index"
UPDATE = "update"
ACTION_COLUMNS = ["index", "id", "action", "body", "seq"]


def _check_fields(fields: Sequence[str]) -> list[str]:
    fields = list(fields)
    if not fields:
        raise ValueError("the document field list must not be empty")
    return fields


def document_actions(changes: DataFrame, index: str, fields: Sequence[str]) -> DataFrame:
    """Accepted changes as index actions (index, id, action, body, seq)."""
    fields = _check_fields(fields)
    image = F.col("image")

    def stored(f: str):
        return blank_to_sentinel(F.try_element_at(image, F.lit(f)))

    insert_body = F.create_map(
        F.lit(DELETE_FLAG), F.lit(LIVE),
        *[x for f in fields for x in (F.lit(f), F.coalesce(stored(f), F.lit(NULL_MARKER)))],
    )
    listed = F.array(*[F.lit(f) for f in fields])
    update_body = F.transform_values(
        F.map_filter(image, lambda k, _v: F.array_contains(listed, k)),
        lambda _k, v: blank_to_sentinel(v),
    )
    op = F.col("op")
    body = (
        F.when(op == F.lit("I"), insert_body)
        .when(op == F.lit("D"), F.create_map(F.lit(DELETE_FLAG), F.lit(DELETED)))
        .otherwise(update_body)
    )
    return changes.select(
        F.lit(index).alias("index"),
        salted_row_key(F.col("key_text")).alias("id"),
        F.when(op == F.lit("I"), F.lit(INDEX)).otherwise(F.lit(UPDATE)).alias("action"),
        body.alias("body"),
        F.col("pos").alias("seq"),
    )


def documents_of_rows(rows: DataFrame, index: str, fields: Sequence[str]) -> DataFrame:
    """``index`` actions that rebuild every document from the row view of a wide-row table.

    Every row gets a document, soft-deleted ones too, so that no later update misses its document.  A
    listed field without a cell gets the null marker; a row without a flag is live.
    """
    values = [(DELETE_FLAG, LIVE), *((f, NULL_MARKER) for f in _check_fields(fields))]
    body = F.create_map(*[x for name, missing in values
                          for x in (F.lit(name), F.coalesce(F.try_element_at("cells", F.lit(name)), F.lit(missing)))])
    return rows.select(F.lit(index).alias("index"), F.col("row_key").alias("id"), F.lit(INDEX).alias("action"), body.alias("body"),
                       F.lit("").alias("seq"))


def action_op(action: str = "action", body: str = "body"):
    """The change operation behind an action: I, U, or D (an update setting only the flag)."""
    return (
        F.when(F.col(action) == F.lit(INDEX), F.lit("I"))
        .when(F.map_contains_key(F.col(body), F.lit(DELETE_FLAG)), F.lit("D"))
        .otherwise(F.lit("U"))
    )


def _members(fields: Sequence[str]) -> list[str]:
    return [DELETE_FLAG, *_check_fields(fields)]


def document_partials(actions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per id, a summary of its actions that merges with other summaries.

    ``_exists`` tells whether an ``index`` was seen, ``_m<i>`` is the
    (seq, value) of the latest action setting member i (the flag, then the
    listed fields), and ``seq`` the latest position.  Summaries of disjoint
    or overlapping action sets merge by the same maxima
    (:func:`merge_document_partials`), which is what compaction relies on.
    """
    body = F.col("body")

    def setter(member: str):
        present = F.map_contains_key(body, F.lit(member))
        return F.when(present, F.struct(F.col("seq").alias("seq"),
                                         F.try_element_at(body, F.lit(member)).alias("value")))

    return actions.groupBy("id").agg(
        F.max(F.col("action") == F.lit(INDEX)).alias("_exists"),
        F.first("index", ignorenulls=True).alias("index"),
        *[F.max(setter(m)).alias(f"_m{i}") for i, m in enumerate(_members(fields))],
        F.max("seq").alias("seq"),
    )


def merge_document_partials(partials: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Merge summaries of the same ids (from several batches or generations)."""
    return partials.groupBy("id").agg(
        F.max("_exists").alias("_exists"),
        F.first("index", ignorenulls=True).alias("index"),
        *[F.max(f"_m{i}").alias(f"_m{i}") for i in range(len(_members(fields)))],
        F.max("seq").alias("seq"),
    )


def documents_from_partials(partials: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The documents that exist: index, id, the flag, the listed fields and seq."""
    members = _members(fields)
    return partials.where(F.col("_exists")).select(
        "index", "id", *[F.col(f"_m{i}.value").alias(m) for i, m in enumerate(members)], "seq"
    )


def document_state(actions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The documents the actions leave behind, soft-deleted ones included.

    Columns: index, id, the flag, one column per listed field, and seq (the
    position of the last applied action).  Each member is the value of the
    latest action that sets it: one aggregation per id, combined map-side.
    Replays and order do not matter.
    """
    return documents_from_partials(document_partials(actions, fields), fields)


def document_orphans(actions: DataFrame) -> DataFrame:
    """Update actions that reach an id before its first ``index``: (id, seq, op).

    The actions are written once, so that the changes behind them are decoded
    once.  The per-id first index position is one row per id; the join back to the
    updates is a sort-merge join whose hot ids adaptive execution splits (or a
    broadcast when the runtime size allows it).
    """
    distinct = materialize(actions.select("id", "seq", "action", action_op().alias("op")).dropDuplicates(["id", "seq"]), "actions")
    first_index = (
        distinct.where(F.col("action") == F.lit(INDEX))
        .groupBy("id")
        .agg(F.min("seq").alias("_first_index"))
    )
    updates = distinct.where(F.col("action") == F.lit(UPDATE))
    joined = updates.join(first_index, "id", "left")
    orphan = F.col("_first_index").isNull() | (F.col("seq") < F.col("_first_index"))
    return joined.where(orphan).select("id", "seq", "op")
