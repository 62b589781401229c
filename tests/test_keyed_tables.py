"""Merges by key, named partitions, commit feeds, expiry and phrases, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowtide.operators import history as h
from rowtide.operators.merge import touched_partitions
from rowtide.session import new_work_path, scratch_database
from rowtide.sinks import history_tables as ht
from rowtide.sinks import keyed_tables, tables
from rowtide.streaming.commit_feed import feed_changes

MEMBER = "id long, name string, day string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_deltas_merge_without_moving_the_table(spark):
    table = f"{scratch_database(spark, 'keyed')}.members"
    base = [(i, f"n{i}", f"d{i % 3}") for i in range(500)]
    keyed_tables.write_keyed_table(spark.createDataFrame(base, MEMBER), table, "id", buckets=12)
    delta = spark.createDataFrame([(3, "new", "d9"), (3, "newer", None), (3, "newer", "d0"), (900, None, "d1"), (None, "lost", "d1")], MEMBER)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = plan(keyed_tables.merged_by_key(spark.table(table), delta, "id", ["name"]))
        assert "Exchange" not in merged[merged.index("SortMergeJoin"):merged.index("FileScan")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = sorted([r for r in base if r[0] != 3] + [(3, "newer", "d0"), (900, None, "d1")], key=repr)
    rejects = new_work_path(spark, "no-key")
    for _ in range(2):  # merging again changes nothing
        keyed_tables.merge_into_keyed_table(delta, table, "id", ["name"], rejects)
        assert rows(spark.table(table)) == want and rows(spark.read.parquet(rejects)) == [(None, "lost", "d1")]
        assert keyed_tables.bucket_count(spark, table) == 12 and len(spark.table(table).inputFiles()) <= 12


def test_delivered_files_become_a_partition(spark):
    table = f"{scratch_database(spark, 'named')}.members"
    spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2")], MEMBER).write.partitionBy("day").saveAsTable(table)
    others = {f for f in spark.table(table).where("day = 'd1'").inputFiles()}
    path = new_work_path(spark, "delivery")
    spark.createDataFrame([(5, "x"), (5, "x"), (None, "y")], "id long, name string").write.parquet(path)
    for day in ("d2", "it's new"):
        for _ in range(2):
            tables.load_partition(spark, path, table, "day", day, overwrite=True)
        loaded = spark.table(table).where(F.col("day") == day)
        assert rows(loaded.drop("day")) == [(5, "x"), (5, "x"), (None, "y")]
        assert all(path in f for f in loaded.inputFiles())
    assert set(spark.table(table).where("day = 'd1'").inputFiles()) == others
    tables.load_partition(spark, path, table, "day", "d1", overwrite=False)
    assert rows(spark.table(table).where("day = 'd1'").select("id")) == [(1,), (5,), (5,), (None,)]


def test_untouched_partitions_are_not_read(spark):
    table = f"{scratch_database(spark, 'touched')}.members"
    spark.createDataFrame([(i, "a", f"d{i}") for i in range(9)], MEMBER).write.partitionBy("day").saveAsTable(table)
    found = touched_partitions(spark.table(table), spark.createDataFrame([(1, "x", "d4"), (1, "x", "d7")], MEMBER), "day")
    assert {r.id for r in found.collect()} == {4, 7}
    filters = plan(found).split("PartitionFilters: [")[1].split("]")[0]
    assert "d4" in filters and "d7" in filters


HISTORY = "uid string, name string, addr string, update_time string, ts string, commit_id long, commit_ts timestamp, operation string, app_id string"


def commit(spark, number, operation, *records):
    """Made-up commit: (uid, addr, ts) each, all in partition value 'p'."""
    when = dt.datetime(2025, 3, 1, 0, number)
    return spark.createDataFrame([(uid, "p", addr, None, ts, number, when, operation, "app") for uid, addr, ts in records], HISTORY).coalesce(1)


def test_feed_delivers_each_change_once_over_restarts(spark):
    root = new_work_path(spark, "feed")
    commits = [("append", ("a", "1", "10"), ("a", "2", "10"), ("b", "1", "10")), ("delete", ("a", "2", "10"), ("c", "1", "1")),
               ("upsert", ("a", "3", "5"), ("b", "1", "10")), ("delete", ("b", "1", "10")), ("delete", ("b", "1", "10"))]
    for batch in (commits[:2], commits[2:3], [], commits[3:]):
        for number, (operation, *records) in enumerate(commits, 1):
            if any(c is x for x in batch for c in [commits[number - 1]]):
                commit(spark, number, operation, *records).write.mode("append").parquet(f"{root}/history")
        stream = spark.readStream.schema(HISTORY).parquet(f"{root}/history")
        feed_changes(stream, ["name", "uid"], ["ts", "update_time", "addr"], f"{root}/out", f"{root}/checkpoint",
                     available_now=True).awaitTermination()
    found = spark.read.parquet(f"{root}/out").select("commit_id", "uid", "change", "addr")
    assert rows(found) == [(1, "a", "insert", "2"), (1, "b", "insert", "1"), (2, "a", "delete", "2"), (3, "a", "insert", "3"),
                           (3, "b", "update", "1"), (4, "b", "delete", "1")]


def test_commits_after_an_expiry_show_in_the_table(spark):
    table = f"{scratch_database(spark, 'expiry')}.profiles"
    first = commit(spark, 1, "append", ("a", "1", "10"), ("b", "1", "10"), ("c", "1", "10"))
    first.unionByName(commit(spark, 2, "upsert", ("a", "2", "11"))).write.saveAsTable(table)
    ht.expire_history(spark, table, "20250301000200000", "uid", "name", "ts")
    columns = ["uid", "name", "addr", "update_time", "ts"]
    batch = "batch int, batch_ts timestamp, uid string, name string, addr string, update_time string, ts string"
    new = spark.createDataFrame([(1, dt.datetime(2025, 3, 2), "d", "p", "9", None, "12")], batch)
    ht.upsert_into(spark, table, new, "uid", "name", "ts", "batch", "batch_ts")
    ht.delete_from(spark, table, new.withColumn("uid", F.lit("b")), "uid", "name", "ts", "batch", "batch_ts", columns)
    ht.delete_where(spark, table, F.col("uid") == "c", "uid", "name", "ts", columns)
    current = h.snapshot(ht.read_history(spark, table), ["name", "uid"], "ts", columns)
    assert rows(current.select("uid", "addr")) == [("a", "2"), ("d", "9")]
