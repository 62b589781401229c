"""Numbers that tell the rows of a table apart, also rows that have no id or share one."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import materialize

#: Rows of one file, at most.
_FILE_ROWS_BITS = 40
#: Row numbers that differ in so many lower bits only are packed together.
_STRETCH_BITS = 12


def unused_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores added until no taken column has it."""
    taken = {column.lower() for column in taken}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, name: str, stored: bool = False) -> DataFrame:
    """``docs`` with a number per row in column ``name``, the same number whenever the result is read.

    In general this writes the rows first.  ``stored`` says that ``docs`` is read from files and at most
    filtered since: then a row's file and its place there make its number, and nothing is written but a
    list of the files.
    """
    if not stored:
        return materialize(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")
    path, place, number = (unused_name(f"{name}_{part}", docs.columns) for part in ("path", "place", "file"))
    located = docs.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(place))
    files = located.select(path).distinct().withColumn(number, F.row_number().over(Window.orderBy(path)).cast("long"))
    files = materialize(files, "files")  # one row per file
    return located.join(F.broadcast(files), path).select(
        *(F.col(f"`{c}`") for c in docs.columns), (F.shiftleft(number, _FILE_ROWS_BITS) + F.col(place)).alias(name))


def _pack(table: pa.Table) -> pa.Table:
    values = np.zeros(1 << _STRETCH_BITS, np.int32)
    values[table["place"].to_numpy()] = table["value"].to_numpy()
    return pa.table({"stretch": table["stretch"][:1], "packed": pa.array([values], pa.list_(pa.int32()))})


def with_values(rows: DataFrame, row: str, values: DataFrame, name: str) -> DataFrame:
    """``rows`` with an int column ``name``, from ``values`` (row, value) by the row numbers in column ``row``; 0 for rows it lacks.

    The values are packed by stretches of row numbers and stored by themselves.  Being so small, the table
    goes to the rows where Spark's size limit for broadcasts allows it, and the rows need not be shuffled.
    """
    stretch, packed = unused_name("stretch", [*rows.columns, name]), unused_name("packed", [*rows.columns, name])
    last = (1 << _STRETCH_BITS) - 1
    table = (values.select(F.shiftright("row", _STRETCH_BITS).alias("stretch"), F.col("row").bitwiseAND(last).cast("int").alias("place"),
                           F.col("value").cast("int").alias("value"))
             .groupBy("stretch").applyInArrow(_pack, "stretch long, packed array<int>"))
    table = materialize(table, "packed", lasting=True).toDF(stretch, packed)
    return (rows.withColumn(stretch, F.shiftright(row, _STRETCH_BITS)).join(table, stretch, "left")
            .withColumn(name, F.coalesce(F.get(packed, F.col(row).bitwiseAND(last).cast("int")), F.lit(0))).drop(stretch, packed))
