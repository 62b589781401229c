"""Partition-aware merges: literal pruning and its semi-join fallback give the same result."""

from pyspark.sql import functions as F

from rowtide.operators.merge import touched_partitions
from rowtide.session import scratch_database
from rowtide.sinks import tables

SCHEMA = "id long, name string, d string"
# Made-up rows.  Key 5 moves from untouched d3 to d4 and keeps its old row;
# key 9's delta row wins (name order) and leaves d7 with only key 10's
# delta row, which loses to the base row in d1, so d7 must end up empty.
BASE = [(1, "a", "d1"), (2, "b", "d1"), (5, "a", "d3"), (9, "q", "d7"), (10, "a", "d1"), (None, "n", "d1")]
DELTA = [(2, "c", "d1"), (5, "b", "d4"), (9, "p", "d1"), (10, "zz", "d7"), (7, "x", "d5"), (None, "m", "d1"),
         (1, "a", "d2")]
MERGED = [(1, "a", "d2"), (2, "b", "d1"), (5, "a", "d3"), (5, "b", "d4"), (7, "x", "d5"), (9, "p", "d1"),
          (10, "a", "d1"), (None, "n", "d1"), (None, "m", "d1")]


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


def test_touched_partition_scan(spark):
    base = spark.createDataFrame(BASE, SCHEMA)
    delta = spark.createDataFrame(DELTA, SCHEMA)
    got = [tuple(r) for r in touched_partitions(base, delta, "d").collect()]
    assert ordered(got) == ordered([r for r in BASE if r[2] in {"d1", "d2", "d4", "d5", "d7"}])


def test_partition_merge(spark):
    table = f"{scratch_database(spark, 'merge')}.t"
    spark.createDataFrame(BASE, SCHEMA).write.format("parquet").partitionBy("d").saveAsTable(table)
    delta = spark.createDataFrame(DELTA, SCHEMA)
    order = [F.col("name"), F.col(tables.DELTA_FIRST)]
    tables.partition_merge(spark, table, delta, ["id"], order, "d")
    got = [tuple(r) for r in spark.table(table).select("id", "name", "d").collect()]
    assert ordered(got) == ordered(MERGED)
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert "d=d7" not in parts and "d=d3" in parts
