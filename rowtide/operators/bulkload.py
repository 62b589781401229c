"""Bulk loads into a wide-row table: parsing, keys, cells and sorted key-range files.

A bulk load turns each input row into one cell per column under a salted row
key, assigns every row key to a fixed key range (region) and writes, per
region, files whose cells are sorted by (row_key, qualifier) and whose key
ranges do not overlap, the layout a wide-row store ingests directly.

The plan has a single exchange: rows are routed to their (region, split)
task by id before being expanded to cells, then sorted inside the task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.keys import KEY_SPACE, bucket_step, hex_bound, hex_bucket
from rowtide.functions.values import value_text
from rowtide.session import materialize

DEFAULT_SEPARATOR = "\u0001"
TOO_MANY_FIELDS = "too_many_fields"
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "bucket"]


class ConfigError(ValueError):
    """A load configuration that cannot be used (empty, or clashing names)."""


def conform_to_config(config: DataFrame) -> DataFrame:
    """The load schema of every configuration: upper-cased names in code-point order.

    ``config`` has (config_name, column_name, ordinal); list and flat shapes
    give the same rows.  A configuration with two entries (ordinals) whose
    names are equal after upper-casing is invalid and yields no rows; copies
    of one entry are not a clash.
    """
    named = config.select("config_name", F.upper("column_name").alias("column_name")).distinct()
    clashes = (
        config.groupBy("config_name", F.upper("column_name").alias("u"))
        .agg(F.countDistinct("ordinal").alias("n"))
        .where(F.col("n") > 1)
        .select("config_name")
        .distinct()
    )
    valid = named.join(clashes, "config_name", "left_anti")
    position = F.row_number().over(Window.partitionBy("config_name").orderBy("column_name"))
    return valid.select(
        "config_name",
        position.cast("int").alias("position"),
        "column_name",
        F.lit("string").alias("data_type"),
        F.lit(True).alias("nullable"),
    )


def config_columns(config: DataFrame, config_name: str, declared_order: bool = False) -> list[str]:
    """Validated, upper-cased column names of one configuration, sorted by name or in declared order.

    A configuration lists columns, not rows, so it is read on the driver.
    """
    entries = (config.where(F.col("config_name") == F.lit(config_name))
               .select(F.upper("column_name").alias("name"), "ordinal").distinct().collect())
    if not entries:
        raise ConfigError(f"configuration {config_name!r} has no columns")
    upper = [e["name"] for e in entries]
    dupes = sorted({u for u in upper if upper.count(u) > 1})
    if dupes:
        raise ConfigError(f"configuration {config_name!r} repeats columns {dupes}")
    if declared_order:
        return [e["name"] for e in sorted(entries, key=lambda e: e["ordinal"])]
    return sorted(set(upper))


def parse_delimited(
    lines: DataFrame,
    columns: Sequence[str],
    separator: str = DEFAULT_SEPARATOR,
    line_col: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split lines at every separator, literally, and bind fields to columns by position.

    Empty fields stay empty strings; a short line leaves the remaining
    columns null; a line with too many fields gets reject_reason
    'too_many_fields' and null columns.  Field text is not changed.
    """
    pattern = "\\Q" + separator + "\\E"
    parts = F.split(F.col(line_col), pattern, -1)
    too_many = F.size(parts) > F.lit(len(columns))
    staged = lines.select(*keep, parts.alias("_parts"), too_many.alias("_too_many"))
    fields = [
        F.when(~F.col("_too_many"), F.get(F.col("_parts"), i)).alias(name)
        for i, name in enumerate(columns)
    ]
    reason = F.when(F.col("_too_many"), F.lit(TOO_MANY_FIELDS)).alias("reject_reason")
    return staged.select(*keep, *fields, reason)


def delimited_lines(df: DataFrame, columns: Sequence[str], null_marker: str,
                    separator: str = DEFAULT_SEPARATOR) -> DataFrame:
    """Rows as delimited lines: the row's columns and ``line``, null where the format cannot hold the row.

    The format has no quoting, so text with the separator or a line break does not fit.
    """
    types = dict(df.dtypes)
    texts = F.array(*[F.coalesce(value_text(F.col(c), types[c]), F.lit(null_marker)) for c in columns])
    breaks = F.exists(texts, lambda t: t.contains(separator) | t.contains("\n") | t.contains("\r"))
    return df.select("*", F.when(~breaks, F.array_join(texts, separator)).alias("line"))


def unpivot_cells(
    df: DataFrame,
    row_key: Column,
    columns: Sequence[str],
    family: str,
    null_marker: str,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One cell per (row, column): qualifier is the column name, value its text.

    Only null becomes the marker; empty and blank text is kept.
    """
    types = dict(df.dtypes)
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("qualifier"),
            F.coalesce(value_text(F.col(c), types[c]), F.lit(null_marker)).alias("value"),
        )
        for c in columns
    ])
    return df.select(
        row_key.alias("row_key"), *extra, F.lit(family).alias("family"), F.inline(cells)
    ).select("row_key", "family", "qualifier", "value", *extra)


def region_split(row_key: Column, regions: int, splits: int) -> tuple[Column, Column]:
    """(region, split) of a row key: the region's range is cut into equal sub-ranges.

    Sub-ranges are computed inside each region, so they nest exactly in it.
    """
    region = hex_bucket(row_key, regions)
    step = bucket_step(regions)
    prefix = F.substring(row_key, 1, 8)
    valid = row_key.isNotNull() & prefix.rlike("^[0-9a-fA-F]{8}$")
    value = F.conv(prefix, 16, 10).cast("long")
    lower = region.cast("long") * F.lit(step)
    upper = F.when(region == F.lit(regions - 1), F.lit(KEY_SPACE - 1)).otherwise(lower + F.lit(step - 1))
    sub_step = F.greatest(F.floor((upper - lower + 1) / F.lit(splits)), F.lit(1))
    split = F.least(F.floor((value - lower) / sub_step), F.lit(splits - 1)).cast("int")
    return region, F.when(valid, split).otherwise(F.lit(0)).cast("int")


def route_rows(df: DataFrame, row_key: Column, regions: int, splits: int) -> DataFrame:
    """Attach row_key, bucket and split, and move every row to its (bucket, split) task.

    Task ids are computed, not hashed, so each of the regions * splits tasks
    holds exactly one key range.
    """
    keyed = df.select("*", row_key.alias("row_key"))
    region, split = region_split(F.col("row_key"), regions, splits)
    keyed = keyed.select("*", region.alias("bucket"), split.alias("split"))
    task = F.col("bucket") * F.lit(splits) + F.col("split")
    return keyed.repartitionById(regions * splits, task)


def write_sorted_ranges(cells: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write cells as files partitioned by bucket, each sorted by row_key then qualifier.

    ``cells`` must already be routed so that each task holds one key range
    (see :func:`route_rows`); every task then writes one sorted file into its
    bucket's folder.
    """
    ordered = cells.sortWithinPartitions("bucket", "row_key", "qualifier")
    ordered.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path)


def read_cells(cells_path: str, spark) -> DataFrame:
    return spark.read.parquet(cells_path).select(*CELL_COLUMNS)


def region_histogram(row_keys: DataFrame, n: int, start: int = 0, end: int = KEY_SPACE - 1) -> DataFrame:
    """Even split of the key range from ``start`` to ``end`` into n ranges, with the number of row keys in each.

    Without bounds the whole key space is split, and keys without a hexadecimal prefix count for the first
    range; with them only keys inside count.
    The n-row range table is built by Spark and joined to per-range counts, so
    empty ranges appear with zero.
    """
    step = bucket_step(n, start, end)
    if (start, end) != (0, KEY_SPACE - 1):
        prefix = F.substring("row_key", 1, 8)
        place = F.when(prefix.rlike("^[0-9a-fA-F]{8}$"), F.conv(prefix, 16, 10).cast("long"))
        row_keys = row_keys.where(place.between(start, end))
    counts = row_keys.groupBy(hex_bucket(F.col("row_key"), n, start, end).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    spark = row_keys.sparkSession
    ranges = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    lower = F.col("bucket").cast("long") * F.lit(step) + F.lit(start)
    upper = F.when(F.col("bucket") == F.lit(n - 1), F.lit(end)).otherwise(lower + F.lit(step - 1))
    bounds = ranges.select("bucket", hex_bound(lower).alias("lower"), hex_bound(upper).alias("upper"))
    return bounds.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def positions_within(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``position``: 1-based rank of each row within its group in ``order``.

    A global sort spreads every group over many tasks (no group is gathered
    in one task).  Each row gets its place inside its sorted partition; a
    small table of per-(partition, group) counts gives the offsets of the
    earlier partitions.  The sorted rows are checkpointed so that both uses
    see the same order.
    """
    ordered = df.orderBy(group, *order)
    numbered = materialize(
        ordered.select("*", F.spark_partition_id().alias("_pid"),
                       F.monotonically_increasing_id().alias("_mid"))
    )
    stats = numbered.groupBy("_pid", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_pid", group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = numbered.join(offsets, ["_pid", group])
    position = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return joined.select(*df.columns, position.cast("bigint").alias("position"))


def even_file_borders(lines: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """Where to cut every bucket's sorted cells, so that all load files have about the same size.

    ``lines`` has bucket, row_key and line_id, unique per line, and each line gives one cell per column.
    Cells order by row key, qualifier and line id, so a row key, and even one cell repeated many times,
    can span files.  About ``files`` are made: every bucket's last one may be partly filled.  One row
    per bucket: bucket, first_file (files of all buckets before), files, and ``borders``, the first cell
    of each file but the bucket's first.  Only the borders themselves reach the driver.
    """
    qualifiers = sorted(columns)
    width = len(qualifiers)
    placed = positions_within(lines.select("bucket", "row_key", "line_id"), "bucket", ["row_key", "line_id"])
    keys = placed.groupBy("bucket", "row_key").agg((F.min("position") - 1).alias("first"), F.count(F.lit(1)).alias("lines"))
    sizes = {r["bucket"]: r["lines"] * width for r in keys.groupBy("bucket").agg(F.sum("lines").alias("lines")).collect()}
    share = max(sum(sizes.values()) / files, 1)
    plan = [(bucket, math.ceil(cells / share), cells) for bucket, cells in sorted(sizes.items())]
    starts = [(bucket, -(-number * cells // count)) for bucket, count, cells in plan for number in range(1, count)]
    spark = lines.sparkSession
    wanted = spark.createDataFrame(starts, "bucket int, start long")
    inside = (F.col("start") >= F.col("first") * width) & (F.col("start") < (F.col("first") + F.col("lines")) * width)
    place = F.col("start") - F.col("first") * width
    found = (keys.withColumnRenamed("bucket", "of").join(F.broadcast(wanted), (F.col("of") == F.col("bucket")) & inside)
             .select("bucket", (F.col("first") + place % F.col("lines") + 1).alias("position"),
                     F.element_at(F.array(*map(F.lit, qualifiers)), (F.floor(place / F.col("lines")) + 1).cast("int")).alias("qualifier")))
    cells = placed.join(F.broadcast(found), ["bucket", "position"]).select("bucket", "row_key", "qualifier", "line_id").collect()
    first, rows = 0, []
    for bucket, count, _ in plan:
        rows.append((bucket, first, count, sorted(tuple(c)[1:] for c in cells if c["bucket"] == bucket)))
        first += count
    return spark.createDataFrame(
        rows, "bucket int, first_file int, files int, borders array<struct<row_key:string,qualifier:string,line_id:bigint>>")


def write_even_files(lines: DataFrame, columns: Sequence[str], family: str, null_marker: str, path: str, files: int) -> None:
    """Replace ``path`` with the cells of ``lines`` as about ``files`` sorted files of even size.

    ``lines`` has the columns, bucket, row_key and line_id, and must give the same rows whenever it is
    read.  A line travels once to each file that takes cells of it, which is one file unless its row key
    holds a good part of one.  Files lie in folders by bucket and file number.
    """
    cuts = materialize(even_file_borders(lines, columns, files), "borders")
    total = cuts.agg(F.coalesce(F.sum("files"), F.lit(1))).first()[0]

    def file_of(qualifier: Column) -> Column:
        cell = F.struct("row_key", qualifier.alias("qualifier"), "line_id")
        return F.size(F.filter("borders", lambda border: border <= cell))

    qualifiers = sorted(columns)
    spread_over = F.sequence(file_of(F.lit(qualifiers[0])), file_of(F.lit(qualifiers[-1])))
    routed = (lines.join(F.broadcast(cuts), "bucket").withColumn("file_no", F.explode(spread_over))
              .withColumn("task", F.col("first_file") + F.col("file_no")).drop("first_file", "files", "borders"))
    types = dict(lines.dtypes)
    cells = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.coalesce(value_text(F.col(c), types[c]), F.lit(null_marker)).alias("value"))
                      for c in qualifiers])
    own = F.filter(cells, lambda cell: file_of(cell["qualifier"]) == F.col("file_no"))
    held = (routed.repartitionById(total, F.col("task")).join(F.broadcast(cuts), "bucket")
            .select("row_key", F.lit(family).alias("family"), "bucket", "file_no", F.inline(own)))
    (held.sortWithinPartitions("bucket", "file_no", "row_key", "qualifier").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("bucket", "file_no").parquet(path))
