"""Published rows, reconciliation, rows left by key changes, range splits, re-sent writes and file hand-over."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.functions.keys import salted_row_key
from rowtide.operators import history as h
from rowtide.operators.cells import cell_mutations, fold_cells
from rowtide.operators.replica import split_hottest_range, stale_rekeyed_rows, typed_value
from rowtide.plans import bulk, history
from rowtide.session import new_work_path, scratch_database
from rowtide.sinks import history_tables as ht
from tests.helpers import spark_rows, tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


@pytest.mark.parametrize("data_type,cases", [
    ("bigint", {"7": 7, "-07": -7, "+7": None, " 7": None, "7\n": None, "7.0": None, "٧": None, "9" * 19: None}),
    ("int", {"2147483647": 2147483647, "2147483648": None, "": None}),
    ("decimal(38,9)", {
        "1.10": Decimal("1.1"), "-1.5e3": Decimal(-1500), "12E-1": Decimal("1.2"), "0.1234567890": Decimal("0.123456789"),
        "0.1234567891": None, "1e-10": None, "10e-10": Decimal("1e-9"), "1e40": None, "0e99999999999": Decimal(0),
        "1e-99999999999": None, "1.": None, ".5": None, "NaN": None, "1." + "0" * 50: Decimal(1)}),
    ("date", {"2024-02-29": dt.date(2024, 2, 29), "2025-02-29": None, "2024-2-29": None, "2024-02-29 ": None}),
    ("timestamp", {"2025-03-30 02:30:00": 1743301800, "2025-03-30 24:00:00": None, "2025-03-30T02:30:00": None}),
])
def test_typed_values(spark, data_type, cases):
    value = typed_value(F.col("text"), data_type)
    if data_type == "timestamp":
        value = F.unix_seconds(value)
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", value.alias("value")).collect()
    assert {r["text"]: r["value"] for r in rows} == cases


def test_rows_left_by_key_changes(spark):
    # Made-up changes: (operation, position, key before, key after).
    log = [("I", 1, None, "a"), ("U", 2, "a", "b"), ("I", 3, None, "c"), ("U", 4, "c", "d"), ("U", 5, "c", "c"),
           ("I", 6, None, "e"), ("U", 7, "e", "f"), ("D", 8, "e", "e"), ("U", 9, "a", "g"), ("U", 2, "a", "b"),
           ("U", 10, "never written", "h")]
    changes = spark.createDataFrame([(op, f"{pos:020d}", {"id": new}, new, old) for op, pos, old, new in log],
                                    "op string, pos string, image map<string,string>, key_text string, old_key_text string")
    got = stale_rekeyed_rows(changes, fold_cells(cell_mutations(changes))).collect()
    a, g = spark.range(1).select(salted_row_key(F.lit("a")), salted_row_key(F.lit("g"))).first()
    assert [tuple(r) for r in got] == [(a, g, f"{9:020d}", 2)]


def test_split_covers_the_key_space_and_all_writes(spark):
    # Made-up row keys: range 3 of ten takes most writes, in its first and last part.
    keys = ["00000000_a"] * 2 + ["4ccccccb_b"] * 3 + ["66666663_c"] * 4 + ["ffffffff_d"] + ["4ccccccb_e"]
    writes = spark.createDataFrame([(k,) for k in keys], "row_key string")
    rows = sorted(tuple(r) for r in split_hottest_range(writes, 10, 4).collect())
    assert len(rows) == 13 and rows[0][0] == "00000000" and rows[-1][1] == "ffffffff"
    assert all(int(a[1], 16) + 1 == int(b[0], 16) for a, b in zip(rows, rows[1:]))
    assert sum(r[4] for r in rows) == 4
    for lower, upper, row_keys, count, _ in rows:
        inside = [k for k in keys if lower <= k[:8] <= upper]
        assert (row_keys, count) == (len(set(inside)), len(inside))
    empty = split_hottest_range(writes.limit(0), 10, 4).collect()
    assert len(empty) == 13 and [r["lower"] for r in sorted(empty) if r["is_new"]][0] == "00000000"


def test_handed_over_files_load_in_declared_order(spark):
    # Made-up members: text that must survive as it is, and two rows that the format cannot hold.
    rows = [(2, " b ", None), (1, "", "\\N"), (3, "line\nbreak", "x"), (4, "se\u0001parator", "x")]
    root = new_work_path(spark, "handover-test")
    bulk.export_delimited_files(spark.createDataFrame(rows, "z long, b string, a string"), f"{root}/files", f"{root}/bad")
    assert {r["z"] for r in spark.read.parquet(f"{root}/bad").collect()} == {3, 4}
    config = spark.createDataFrame([("m", "z", 0), ("m", "b", 1), ("m", "a", 2)],
                                   "config_name string, column_name string, ordinal int")
    for _ in range(2):
        bulk.load_delimited_files(spark, f"{root}/files", config, "m", ["z"], f"{root}/cells", declared_order=True)
    cells = {(r["row_key"][9:], r["qualifier"]): r["value"] for r in bulk.bl.read_cells(f"{root}/cells", spark).collect()}
    assert cells == {("1", "Z"): "1", ("1", "B"): "", ("1", "A"): "\\N",
                     ("2", "Z"): "2", ("2", "B"): " b ", ("2", "A"): "\\N"}


def test_expiry_keeps_later_reads_and_changes_nothing_twice(spark, folder):
    table = f"{scratch_database(spark, 'expiry_test')}.profiles"
    history.profile_history(spark, folder).write.saveAsTable(table)
    reads = [lambda t: h.snapshot(t, ["name", "uid"], "ts", ["name", "uid", "commit_ts"]),
             lambda t: h.as_of(t, history.EXPIRY_INSTANT, ["name", "uid"], "ts", ["name", "uid", "commit_ts"]),
             lambda t: h.incremental(t, history.EXPIRY_INSTANT, ["name", "uid"], "ts", ["name", "uid", "commit_ts"])]
    before = [spark_rows(read(spark.table(table))) for read in reads]
    sizes = []
    for _ in range(2):
        ht.expire_history(spark, table, history.EXPIRY_INSTANT, "uid", "name", "ts")
        assert [spark_rows(read(spark.table(table))) for read in reads] == before
        sizes.append(spark.table(table).count())
    assert sizes[0] == sizes[1] < history.profile_history(spark, folder).count()


def test_deleting_by_condition_twice_adds_one_commit(spark, folder):
    path = new_work_path(spark, "delete-where-test")
    history.profile_history(spark, folder).write.parquet(path)
    commits = h.commits(ht.read_history(spark, path)).count()
    for _ in range(2):
        ht.delete_where(spark, path, F.col("name") == "name", "uid", "name", "ts", history.DATA_COLUMNS)
        assert h.commits(ht.read_history(spark, path)).count() == commits + 1
    assert h.snapshot(ht.read_history(spark, path), ["name", "uid"], "ts").where("name = 'name'").isEmpty()
