"""Catalog tables and file folders: appends, partition overwrites, exports, loads.

Every writer here is a single distributed Spark write.  Partitioned writes
use the rows' own values (dynamic partitions).  Plain catalog tables cannot
MERGE, DELETE or overwrite a table that the same query reads, so replacing a
table stages the new rows first.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.merge import first_per_key, partition_values
from rowtide.session import materialize

PARTITION_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# Rank column of merge candidates: 0 for delta rows, 1 for rows already in the table.
DELTA_FIRST = "_delta_first"

# CSV settings that keep every value exact: null and empty text stay apart
# (null is an empty field, empty text is ""), surrounding blanks are kept and
# timestamps keep their microseconds and zone.
CSV_EXACT = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
}


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def by_partition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without it every task writes one small file into each partition it
    holds.  The rebalance hint clusters rows on the partition columns, and
    adaptive execution splits a partition that holds a large share of the
    rows into several tasks (and merges small ones), so a hot partition
    value does not end up in a single task.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The partition columns of a catalog table, in table order."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def partitioned_append(df: DataFrame, table: str, partition_cols: Sequence[str]) -> None:
    """Append rows to a partitioned catalog table, creating it on first use.

    Columns are matched by name and partitions are taken from the rows.
    """
    writer = by_partition(df, partition_cols).write.format("parquet").mode("append")
    writer.partitionBy(*partition_cols).saveAsTable(table)


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert into an existing table by column position, not by name."""
    rows = df
    parts = partition_columns(df.sparkSession, table)
    if parts:
        # The insert is positional: the table's partition columns are the last ones.
        positions = df.columns[len(df.columns) - len(parts):]
        rows = by_partition(df, positions)
    rows.write.insertInto(table, overwrite=overwrite)


def csv_export(df: DataFrame, path: str) -> None:
    """Write a table as exactly one header-less CSV file.

    One file needs one writer; the upstream work stays parallel and only the
    final write runs in a single task.
    """
    df.repartition(1).write.mode("overwrite").options(**CSV_EXACT).csv(path)


# On reading, only an unquoted empty field may become null; a quoted empty
# field ("") stays empty text.  The reader's null marker is therefore set to
# a control character that never stands alone in a field.
CSV_EXACT_NULL_ON_READ = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a file written by :func:`csv_export` back with the same schema."""
    return spark.read.schema(schema).options(**CSV_EXACT).option("nullValue", CSV_EXACT_NULL_ON_READ).csv(path)


# Options of a delta file in the warehouse's CSV dialect: header line,
# single-quote quoting with backslash escapes, \N for null, types inferred.
DELTA_CSV = {
    "header": "true",
    "sep": ",",
    "quote": "'",
    "escape": "\\",
    "nullValue": "\\N",
    "inferSchema": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "preferDate": "true",
}


def csv_scan(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a delta CSV file with header, ' quoting, \\N nulls and inferred types.

    ``multi_line`` allows line breaks inside quotes; each file is then read by one task.
    """
    return spark.read.options(**DELTA_CSV, multiLine=multi_line).csv(path)


def parquet_append(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Append a projection to a Parquet folder; existing files are not touched."""
    df.select(*columns).write.mode("append").parquet(path)


def parquet_schema_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files holding different column subsets under one full schema."""
    return spark.read.schema(schema).parquet(path)


def orc_partitioned_write(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace a folder's content with ORC files, one subfolder per partition value."""
    by_partition(df, partition_cols).write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy(*partition_cols).orc(path)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a SQL setting for the duration of one write, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` has rows for.

    Dynamic partition overwrite leaves every other partition and its files
    alone.  Columns go in the table's order, since the insert is positional.
    """
    spark = df.sparkSession
    ordered = by_partition(df.select(*spark.table(table).columns), partition_columns(spark, table))
    with session_setting(spark, PARTITION_OVERWRITE_MODE, "dynamic"):
        ordered.write.insertInto(table, overwrite=True)


def drop_partitions(spark: SparkSession, table: str, partition_col: str, values: Sequence) -> None:
    """Drop the named partitions (and their files) of a catalog table."""
    def literal(v) -> str:
        return "NULL" if v is None else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"

    if values:
        named = ", ".join(f"PARTITION ({partition_col} = {literal(v)})" for v in values)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {named}")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders that were written outside the catalog."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def load_files(
    spark: SparkSession,
    path: str,
    table: str,
    schema: T.StructType,
    partition_cols: Sequence[str],
    overwrite: bool,
    file_format: str = "parquet",
) -> None:
    """Create ``table`` if missing, then load a folder of files into it.

    With ``overwrite`` the table's content is replaced, otherwise added to.
    """
    if not table_exists(spark, table):
        empty = spark.createDataFrame([], schema)
        empty.write.format("parquet").partitionBy(*partition_cols).saveAsTable(table)
    loaded = spark.read.schema(schema).format(file_format).load(path)
    rows = by_partition(loaded.select(*spark.table(table).columns), partition_columns(spark, table))
    with session_setting(spark, PARTITION_OVERWRITE_MODE, "static"):
        rows.write.insertInto(table, overwrite=overwrite)


def load_partition(spark: SparkSession, path: str, table: str, partition_col: str, value: str, overwrite: bool) -> None:
    """Load a folder of Parquet files into one partition of ``table``, whatever other partitions hold.

    With ``overwrite`` the folder becomes the partition's: its files are used as they were delivered, so it
    must stay where it is.  The files that the partition had before stay for the operator to remove.
    Without it the rows are added to the partition.  The files lack the partition column.
    """
    columns = [F.col(c) for c in spark.table(table).columns if c != partition_col]
    quoted = value.replace("\\", "\\\\").replace("'", "\\'")
    named = f"PARTITION ({partition_col} = '{quoted}')"
    if overwrite:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {named} LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} {named} SET LOCATION '{path}'")
    else:
        rows = spark.read.parquet(path).select(*columns, F.lit(value).alias(partition_col))
        rows.select(spark.table(table).columns).write.insertInto(table)
    spark.catalog.refreshTable(table)


def replace_table(spark: SparkSession, table: str, rows: DataFrame, partition_cols: Sequence[str]) -> None:
    """Replace ``table``'s whole content with ``rows``, even when ``rows`` reads that table.

    The new rows are first written to a staging table of their own, so the
    result no longer depends on the old table; then the old content is
    overwritten from the staging copy (same name, schema and partitioning)
    and the staging table, made by this call, is dropped.  This is not
    atomic: a reader during the overwrite may see a partial table.
    """
    staging = f"{table}__staging"
    if table_exists(spark, staging):
        raise RuntimeError(f"staging table {staging} already exists; an earlier replace did not finish")
    columns = spark.table(table).columns
    by_partition(rows.select(*columns), partition_cols).write.format("parquet") \
        .partitionBy(*partition_cols).saveAsTable(staging)
    with session_setting(spark, PARTITION_OVERWRITE_MODE, "static"):
        spark.table(staging).select(*columns).write.insertInto(table, overwrite=True)
    spark.sql(f"DROP TABLE {staging}")


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """A table's columns with simple type names and 0-based positions in name order.

    Heading, '#' and blank rows of DESCRIBE are dropped, and the partition
    column, which DESCRIBE lists twice, appears once.
    """
    described = spark.sql(f"DESCRIBE TABLE {table}")
    name = F.trim(F.col("col_name"))
    columns = (
        described.where(~F.col("col_name").startswith("#") & (name != F.lit("")))
        .select(F.col("col_name").alias("name"), F.col("data_type").alias("type"))
        .distinct()
    )
    return columns.select(
        "name", "type", (F.row_number().over(Window.orderBy("name")) - 1).cast("int").alias("index")
    )


def staged(df: DataFrame) -> DataFrame:
    """Rows cut from their sources, so that a later write may replace those sources."""
    return materialize(df)


def partition_merge(
    spark: SparkSession,
    table: str,
    delta: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    partition_col: str,
) -> None:
    """Merge ``delta`` into a partitioned table by key, rewriting only touched partitions.

    Candidates are the table's rows in the partitions the delta mentions
    (read with partition pruning) plus every delta row; per non-null key the
    first candidate in ``order`` is kept (``order`` may use the column
    ``DELTA_FIRST``: 0 for delta rows, 1 for table rows), and rows with a
    null key are all kept.  Each touched partition then holds exactly the
    kept rows with its value, even none; untouched partitions keep their
    files, so a key that moved keeps its old row there.
    """
    columns = spark.table(table).columns
    touched = partition_values(delta, partition_col)
    if not touched:
        return
    base = spark.table(table).where(F.col(partition_col).isin(touched))
    candidates = base.select(*columns, F.lit(1).alias(DELTA_FIRST)).unionByName(
        delta.select(*columns, F.lit(0).alias(DELTA_FIRST))
    )
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    keyed = first_per_key(candidates.where(~key_null), keys, order)
    merged = keyed.unionByName(candidates.where(key_null)).select(*columns)
    rows = staged(merged)
    overwrite_partitions(rows, table)
    # Touched partitions left without rows are dropped; the list of such
    # partitions is part of the catalog's partition list, not of the rows.
    emptied = delta.select(partition_col).distinct().subtract(rows.select(partition_col).distinct())
    drop_partitions(spark, table, partition_col, [r[0] for r in emptied.collect()])


def partition_merge_from_path(spark: SparkSession, table: str, delta_path: str, keys: Sequence[str],
                              order: Sequence, partition_col: str) -> None:
    """Job entry point: merge the Parquet delta at ``delta_path`` into ``table``."""
    partition_merge(spark, table, spark.read.parquet(delta_path), keys, order, partition_col)
