"""Keyed history folders: upserts, deletes and appends as commits, read back as state."""

import datetime as dt

from pyspark.sql import functions as F

from rowtide.operators import history as h
from rowtide.operators import bulkload as bl
from rowtide.plans import bulk
from rowtide.session import new_work_path
from rowtide.sinks import history_tables as ht

COLUMNS = ["uid", "name", "addr", "ts"]
BATCH = "batch_no long, row_no long, uid string, name string, addr string, ts string, batch_ts timestamp"


def at(minute):
    return dt.datetime(2025, 3, 1, 0, minute)


def state(spark, path):
    rows = h.snapshot(ht.read_history(spark, path), ["name", "uid"], "ts", COLUMNS).collect()
    return {(r["name"], r["uid"]): (r["addr"], r["ts"]) for r in rows}


def test_upsert_delete_and_rerun(spark):
    path = new_work_path(spark, "history-test")
    # Made-up profile rows: a repeated identity inside batch 1 with an equal ts,
    # a partition value differing only by a trailing space, and a later update.
    first = spark.createDataFrame([
        (1, 1, "u1", "a", "street 1", "100", at(1)),
        (1, 2, "u1", "a", "street 2", "100", at(1)),
        (1, 3, "u2", "a ", "lane", "90", at(1)),
        (1, 4, "u2", "a", "road", "80", at(1)),
    ], BATCH)
    second = spark.createDataFrame([(2, 1, "u1", "a", "street 3", "50", at(2))], BATCH)
    for batch in (first, second, second):
        ht.upsert_into(spark, path, batch, "uid", "name", "ts", "batch_no", "batch_ts", app_id="app",
                       tie_breaker="row_no")
    assert state(spark, path) == {("a", "u1"): ("street 3", "50"), ("a ", "u2"): ("lane", "90"),
                                  ("a", "u2"): ("road", "80")}
    requests = spark.createDataFrame([(3, 1, "u2", "a", None, None, at(3)), (3, 2, "u9", "a", None, None, at(3))],
                                     BATCH)
    ht.delete_from(spark, path, requests, "uid", "name", "ts", "batch_no", "batch_ts", COLUMNS, app_id="app")
    assert state(spark, path) == {("a", "u1"): ("street 3", "50"), ("a ", "u2"): ("lane", "90")}
    deletes = ht.read_history(spark, path).where(F.col("operation") == F.lit(h.DELETE)).collect()
    assert [(r["uid"], r["name"], r["addr"]) for r in deletes] == [("u2", "a", "road")]


def test_appends_keep_duplicates(spark):
    path = new_work_path(spark, "history-append-test")
    rows = spark.createDataFrame([(1, 1, "u1", "a", "x", "1", at(1)), (1, 1, "u1", "a", "x", "1", at(1)),
                                  (2, 1, "u2", "b", "y", "2", at(2))], BATCH)
    ht.append_batches(spark, path, rows, "batch_no", "batch_ts", app_id="app")
    back = ht.read_history(spark, path)
    assert back.count() == 3
    assert back.select("commit_id").distinct().count() == 2


def test_catalog_table_load_appends(spark):
    rows = spark.createDataFrame([(1, "ann", None), (2, "bo", "x")], "id long, name string, city string")
    rows.createOrReplaceTempView("people_for_load")
    target = new_work_path(spark, "table-load-test")
    for _ in range(2):
        bulk.load_catalog_table(spark, "people_for_load", ["id"], target, buckets=4)
    cells = bl.read_cells(target, spark).collect()
    assert len(cells) == 2 * 2 * 3
    assert {(c["qualifier"], c["value"]) for c in cells if c["row_key"].endswith("_1")} == {
        ("id", "1"), ("name", "ann"), ("city", "NULL")}
