"""What users and operators of a replicated wide-row table ask of it.

Typed rows for SQL users, the fields in which the search index disagrees, rows
that a key change left behind, and an even split of the busiest key range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.keys import KEY_SPACE, bucket_step, hex_bound, salted_row_key
from rowtide.functions.values import NULL_MARKER
from rowtide.operators.bulkload import region_split
from rowtide.operators.cells import DELETE_FLAG, LIVE

INTEGER = r"\A-?[0-9]+\z"
NUMBER = r"\A-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECOND = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _exact_decimal(text: Column, data_type: str) -> Column:
    """The number a text states, or null where ``data_type`` would have to round it."""
    scale = int(data_type.rstrip(")").split(",")[1])
    whole, fraction, exponent = (F.regexp_extract(text, NUMBER, i) for i in (1, 2, 3))
    digits = F.concat(whole, fraction)
    significant = F.regexp_replace(digits, r"0+\z", "")
    # Decimal places that remain once the exponent is applied and closing zeros are gone.
    places = (F.length(fraction) - (F.length(digits) - F.length(significant))
              - F.coalesce(exponent.try_cast("int"), F.when(exponent == F.lit(""), F.lit(0))))
    return (F.when(~text.rlike(NUMBER), F.lit(None))
            .when(significant == F.lit(""), F.lit(0))
            .when(places <= F.lit(scale), text.try_cast(data_type))).cast(data_type)


def typed_value(text: Column, data_type: str) -> Column:
    """A cell's text as ``data_type``; null unless the whole text is such a value, as written, and exact."""
    if data_type == "string":
        return text
    if data_type.startswith("decimal"):
        return _exact_decimal(text, data_type)
    if data_type == "timestamp":  # the text is in UTC
        return F.when(text.rlike(SECOND), F.concat(text, F.lit("Z")).try_cast("timestamp"))
    return F.when(text.rlike(DAY if data_type == "date" else INTEGER), text.try_cast(data_type))


def typed_rows(view: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Live rows of a wide-row view with one typed column per field of ``schema``.

    A missing cell and the null marker give null.  ``untyped`` names, in order,
    the fields whose text is no value of their type.
    """
    fields = {c: F.nullif(F.try_element_at("cells", F.lit(c)), F.lit(NULL_MARKER)) for c in schema}
    texts = view.where("live").select("row_key", *[text.alias(c) for c, text in fields.items()])
    typed = {c: typed_value(F.col(c), t) for c, t in schema.items()}
    misfits = F.array(*[F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(c)) for c in sorted(schema)])
    return texts.select("row_key", *[v.alias(c) for c, v in typed.items()], F.array_compact(misfits).alias("untyped"))


def disagreements(cells: DataFrame, documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Fields whose value differs between current wide-row cells and documents of the same id.

    Null and the null marker both mean that there is no value.
    """
    rows = cells.where(F.col("qualifier").isin(*fields)).groupBy(F.col("row_key").alias("id")).agg(
        *[F.max(F.when(F.col("qualifier") == F.lit(f), F.col("value"))).alias(f"wide_{f}") for f in fields])
    docs = documents.select("id", *[F.col(f).alias(f"doc_{f}") for f in fields], F.lit(True).alias("has_document"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"wide_{f}").alias("wide_value"),
                               F.col(f"doc_{f}").alias("doc_value")) for f in fields])
    listed = rows.join(docs, "id", "full").select(
        "id", F.inline(pairs), F.coalesce("has_document", F.lit(False)).alias("has_document"))
    marker = F.lit(NULL_MARKER)
    return listed.where(~F.nullif("wide_value", marker).eqNullSafe(F.nullif("doc_value", marker)))


def stale_rekeyed_rows(changes: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows that still look live although an update moved their source row to another key.

    ``changes`` carry ``old_key_text``.  Every change writes at least one cell, so the
    greatest ``seq`` of a row's current cells is its last change: a row written
    after the key moved away is in use again.
    """
    moved = changes.where((F.col("op") == F.lit("U")) & (F.col("old_key_text") != F.col("key_text")))
    away = moved.groupBy(salted_row_key(F.col("old_key_text")).alias("old_row_key")).agg(
        F.max_by(salted_row_key(F.col("key_text")), "pos").alias("new_row_key"), F.max("pos").alias("seq"))
    rows = cells.groupBy(F.col("row_key").alias("old_row_key")).agg(
        F.count(F.lit(1)).cast("int").alias("cell_count"), F.max("seq").alias("_last"),
        F.max(F.when(F.col("qualifier") == F.lit(DELETE_FLAG), F.col("value"))).alias("_flag"))
    live = F.coalesce(F.col("_flag"), F.lit(LIVE)) == F.lit(LIVE)
    return (away.join(rows, "old_row_key").where(live & (F.col("_last") <= F.col("seq")))
            .select("old_row_key", "new_row_key", "seq", "cell_count"))


def split_hottest_range(writes: DataFrame, ranges: int, parts: int) -> DataFrame:
    """The ``ranges`` even key ranges with the one that takes most writes cut into ``parts``.

    Writes are counted once, for every part of every range; the layout is then
    chosen among those ``ranges * parts`` counts.
    """
    per_row = writes.groupBy("row_key").agg(F.count(F.lit(1)).alias("writes"))
    region, part = region_split(F.col("row_key"), ranges, parts)
    counts = per_row.groupBy(region.alias("region"), part.alias("part")).agg(
        F.count(F.lit(1)).alias("row_keys"), F.sum("writes").alias("writes"))
    layout = writes.sparkSession.range(ranges * parts).select(
        F.floor(F.col("id") / parts).cast("int").alias("region"), (F.col("id") % parts).cast("int").alias("part"))
    counted = layout.join(F.broadcast(counts), ["region", "part"], "left").fillna(0, ["row_keys", "writes"])
    total = F.sum("writes").over(Window.partitionBy("region"))
    hottest = F.max(F.struct("total", -F.col("region"))).over(Window.partitionBy())
    chosen = counted.withColumn("total", total).withColumn("is_new", hottest["col2"] == -F.col("region"))

    step = bucket_step(ranges)
    start = F.col("region").cast("long") * step
    end = F.when(F.col("region") == ranges - 1, F.lit(KEY_SPACE - 1)).otherwise(start + (step - 1))
    part_step = F.floor((end - start + 1) / F.lit(parts))
    lower = start + F.col("part") * part_step
    upper = F.when(F.col("part") == parts - 1, end).otherwise(lower + part_step - 1)
    bounds = chosen.select("is_new", "row_keys", "writes",
                           F.when(F.col("is_new"), lower).otherwise(start).alias("lower"),
                           F.when(F.col("is_new"), upper).otherwise(end).alias("upper"))
    return bounds.groupBy("lower", "upper", "is_new").agg(
        F.sum("row_keys").alias("row_keys"), F.sum("writes").alias("writes")
    ).select(hex_bound(F.col("lower")).alias("lower"), hex_bound(F.col("upper")).alias("upper"),
             "row_keys", "writes", "is_new")
