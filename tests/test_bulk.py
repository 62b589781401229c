"""Bulk loads and row keys: cells against the parsed lines, sorted disjoint files, random parts."""

import datetime as dt
import hashlib
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.operators import bulkload as bl
from rowtide.plans import bulk, warehouse
from rowtide.session import new_work_path
from tests import cdc_model
from tests.helpers import tables_dir

FOLDER_NAMES = ["sf0.01", "odd"]
STEP = 2 ** 32 // bulk.REGIONS


def bucket_of(row_key):
    prefix = row_key[:8]
    return min(int(prefix, 16) // STEP, bulk.REGIONS - 1)


@pytest.fixture(scope="module", params=FOLDER_NAMES)
def folder(request):
    path = tables_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def loaded(spark, folder):
    target = new_work_path(spark, "bulk-test")
    bulk.load_lines(bulk.extract_lines(spark, folder), bulk.export_config(spark, folder), bulk.CUSTOMER_CONFIG,
                    bulk.CUSTOMER_ID, target)
    return target


def test_file_load_cells_match_parsed_lines(spark, folder, loaded):
    parsed = bulk.parse_delimited(spark, folder).where(F.col("reject_reason").isNull()).collect()
    columns = bl.config_columns(bulk.export_config(spark, folder), bulk.CUSTOMER_CONFIG)
    expected, null_lines = [], 0
    for row in parsed:
        if row["CUST_ID"] is None:
            null_lines += 1
            continue
        key = cdc_model.salted(row["CUST_ID"])
        expected += [(key, "info", c, "\\N" if row[c] is None else row[c], bucket_of(key)) for c in columns]
    cells = bl.read_cells(loaded, spark).collect()
    keyed = [tuple(c) for c in cells if "_NULL" not in c["row_key"]]
    assert sorted(keyed) == sorted(expected)
    random_keys = {}
    for c in cells:
        if "_NULL" in c["row_key"]:
            salt, text = c["row_key"].split("_", 1)
            assert re.fullmatch(r"NULL[0-9]+", text) and hashlib.md5(text.encode()).hexdigest()[:8] == salt
            assert c["bucket"] == bucket_of(c["row_key"])
            random_keys[c["row_key"]] = random_keys.get(c["row_key"], 0) + 1
    assert len(random_keys) == null_lines and all(n == len(columns) for n in random_keys.values())


def test_files_are_sorted_disjoint_ranges(loaded):
    for bucket_dir in sorted(os.listdir(loaded)):
        if not bucket_dir.startswith("bucket="):
            continue
        ranges = []
        files = [f for f in os.listdir(os.path.join(loaded, bucket_dir)) if f.endswith(".parquet")]
        assert len(files) <= bulk.SPLITS_PER_REGION
        for name in files:
            t = pq.read_table(os.path.join(loaded, bucket_dir, name), columns=["row_key", "qualifier"]).to_pylist()
            pairs = [(r["row_key"], r["qualifier"]) for r in t]
            assert pairs == sorted(pairs)
            if pairs:
                ranges.append((pairs[0][0], pairs[-1][0]))
        ranges.sort()
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_rerun_replaces_the_target(spark, folder, loaded):
    once = bl.read_cells(loaded, spark).count()
    target = new_work_path(spark, "bulk-rerun-test")
    for _ in range(2):
        bulk.load_lines(bulk.extract_lines(spark, folder), bulk.export_config(spark, folder),
                        bulk.CUSTOMER_CONFIG, bulk.CUSTOMER_ID, target)
    assert bl.read_cells(target, spark).count() == once


def test_unknown_id_fails_before_the_target_is_touched(spark, folder, loaded):
    before = bl.read_cells(loaded, spark).count()
    with pytest.raises(bl.ConfigError):
        bulk.load_lines(bulk.extract_lines(spark, folder), bulk.export_config(spark, folder),
                        bulk.CUSTOMER_CONFIG, ["NO_SUCH_ID"], loaded)
    with pytest.raises(bl.ConfigError):
        bulk.load_lines(bulk.extract_lines(spark, folder), bulk.export_config(spark, folder),
                        "no_such_config", bulk.CUSTOMER_ID, loaded)
    assert bl.read_cells(loaded, spark).count() == before


def test_typed_row_key(spark, folder):
    rows = bulk.typed_row_key(spark, folder).collect()
    members = {r["id"]: r["phone"] for r in bulk.member_dw(spark, folder).select("id", "phone").collect()}
    standins = set()
    for r in rows:
        phone = members[r["id"]]
        if phone is None:
            assert re.fullmatch(rf"{r['id']}_NULL[0-9]+", r["key_text"])
            standins.add(r["key_text"])
        else:
            assert r["key_text"] == f"{r['id']}_{phone}"
        assert r["row_key"] == cdc_model.salted(r["key_text"])
    assert len(standins) == sum(1 for p in members.values() if p is None)


def test_surrogate_row_keys_are_distinct_uuids(spark, folder):
    df = bulk.surrogate_row_key(spark, folder).cache()
    keys = [r["row_key"] for r in df.collect()]
    pattern = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")
    assert all(pattern.fullmatch(k) for k in keys)
    assert len(set(keys)) == len(keys) == bulk.member_dw(spark, folder).count()
    df.unpersist()


def test_random_days_are_in_window_and_repeatable(spark, folder):
    first = {r["id"]: r["backfill_day"] for r in warehouse.random_day_backfill(spark, folder).collect()}
    again = {r["id"]: r["backfill_day"] for r in warehouse.random_day_backfill(spark, folder).collect()}
    assert first == again
    assert all("2014-12-28" <= d <= "2020-06-19" for d in first.values())
    if len(first) >= 1000:
        # Ten equal slices of the window should each get about a tenth of the rows.
        start = dt.date(2014, 12, 28)
        bins = [0] * 10
        for d in first.values():
            bins[min((dt.date.fromisoformat(d) - start).days * 10 // 2000, 9)] += 1
        assert all(abs(b - len(first) / 10) < len(first) / 25 for b in bins)


def test_row_to_json_keeps_order_types_and_nulls(spark, folder):
    members = {r["id"]: r for r in bulk.member_dw(spark, folder).collect()}
    for r in bulk.row_to_json(spark, folder).collect():
        obj = json.loads(r["json"])
        assert list(obj) == bulk.MEMBER_JSON_FIELDS
        assert obj == {f: members[r["id"]][f] for f in bulk.MEMBER_JSON_FIELDS}


def test_keyed_messages(spark, folder):
    members = {r["id"]: r for r in bulk.member_dw(spark, folder).collect()}
    rows = bulk.keyed_record_encode(spark, folder).collect()
    assert len(rows) == len(members)
    for r in rows:
        value = json.loads(bytes(r["value"]).decode("utf-8"))
        m = members[value["id"]]
        assert r["topic"] == bulk.MEMBER_TOPIC
        assert bytes(r["key"]).decode("utf-8") == f"{m['id']}_{m['create_date']}"


def test_initial_load_then_replicate_matches_model(spark, folder):
    columns = bl.config_columns(bulk.export_config(spark, folder), bulk.CUSTOMER_CONFIG)
    parsed = bulk.parse_delimited(spark, folder).where(F.col("reject_reason").isNull()).collect()
    loaded = {}
    for row in parsed:
        if row["CUST_ID"] is not None:
            key = cdc_model.salted(row["CUST_ID"])
            for c in columns:
                loaded.setdefault((key, c), set()).add("\\N" if row[c] is None else row[c])
    log = {}
    for rk, _family, q, v, _seq in cdc_model.wide_rows(cdc_model.accepted(
            pq.read_table(os.path.join(folder, "change_log.parquet")).to_pylist(), "ogg.crm.customer")):
        log[(rk, q)] = v
    got = {(r["row_key"], r["qualifier"]): (r["value"], r["source"])
           for r in bulk.initial_load_then_replicate(spark, folder).collect()}
    assert set(got) == set(loaded) | set(log)
    for cell, (value, source) in got.items():
        if cell in log:
            assert (value, source) == (log[cell], "log")
        else:
            assert source == "load" and value in loaded[cell]


def test_date_window_constants():
    start = dt.datetime.fromtimestamp(warehouse.BACKFILL_START_MS / 1000, dt.timezone.utc)
    assert start.date().isoformat() == "2014-12-28"


def test_topic_writer_needs_its_connector(spark):
    from rowtide.sinks.topics import write_to_topic

    messages = spark.createDataFrame([("crm.member", b"1_2024-01-01", b"{}")], "topic string, key binary, value binary")
    # Made-up broker address; nothing connects because the connector is absent here.
    with pytest.raises(Exception, match="(?i)kafka"):
        write_to_topic(messages, "broker.invalid:9092")


def test_load_delimited_files_from_text(spark):
    sep = "\u0001"
    # Made-up export lines: a full line, a short one, one with an extra field,
    # empty and blank fields, a \N null, a trailing CR and a line without an id.
    lines = [
        sep.join(["addr 1", "1.10", "1", "Ann"]),
        sep.join(["", " ", "2"]),
        sep.join(["a", "b", "3", "c", "extra"]),
        sep.join(["x", "\\N", "4", "Di\r"]),
        sep.join(["y", "0", "", "Ed"]),
    ]
    src = new_work_path(spark, "export-lines")
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(src)
    # Made-up configuration in mixed case and declared order.
    config = spark.createDataFrame([("demo", "list", n, i) for i, n in enumerate(["NAME", "Cust_Id", "address", "balance"])],
                                   "config_name string, shape string, column_name string, ordinal int")
    target = new_work_path(spark, "delimited-load")
    bulk.load_delimited_files(spark, src, config, "demo", ["cust_id"], target, regions=2, splits=3)
    cells = {(c["row_key"], c["qualifier"]): c["value"] for c in bl.read_cells(target, spark).collect()}
    by_key = {}
    for (rk, q), v in cells.items():
        by_key.setdefault(rk.split("_", 1)[1], {})[q] = v
    assert by_key["1"] == {"ADDRESS": "addr 1", "BALANCE": "1.10", "CUST_ID": "1", "NAME": "Ann"}
    assert by_key["2"] == {"ADDRESS": "", "BALANCE": " ", "CUST_ID": "2", "NAME": "\\N"}
    # The text reader ends a line at CR LF, so the trailing CR is not part of the field.
    assert by_key["4"] == {"ADDRESS": "x", "BALANCE": "\\N", "CUST_ID": "4", "NAME": "Di"}
    assert by_key[""] == {"ADDRESS": "y", "BALANCE": "0", "CUST_ID": "", "NAME": "Ed"}
    assert "3" not in by_key and len(by_key) == 4
    rejects = spark.read.parquet(f"{target}_rejects").collect()
    assert [r["reject_reason"] for r in rejects] == ["too_many_fields"]
