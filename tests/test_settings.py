"""Results that must not depend on session settings or on how files are split; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from rowtide.functions.values import utc_timestamp_text
from rowtide.operators.envelope import decode_changes
from rowtide.session import new_work_path
from rowtide.sinks import tables


@pytest.fixture
def setting(spark):
    changed = {}

    def put(key, value):
        changed.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield put
    for key, value in changed.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_text_is_utc_across_a_clock_change(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    seconds = [1762061400, 1762065000, -1]  # the first two have the same wall time in New York
    rows = spark.createDataFrame([(s,) for s in seconds], "s long").select(utc_timestamp_text(F.timestamp_seconds("s")))
    assert [r[0] for r in rows.collect()] == ["2025-11-02 05:30:00", "2025-11-02 06:30:00", "1969-12-31 23:59:59"]


def test_replacing_a_folder_drops_old_partitions(spark, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = new_work_path(spark, "orc")
    for rows in ([(1, "a"), (2, "b")], [(3, "a")]):
        tables.orc_partitioned_write(spark.createDataFrame(rows, "id long, part string"), path, ["part"])
    assert [tuple(r) for r in spark.read.orc(path).collect()] == [(3, "a")]


@pytest.mark.parametrize("broken", ["{0} x", "{0}{0}", "{0}],[{0}", "{0},{0}", "1.2.3", "01", "'1'", "NaN"])
def test_values_must_be_one_strict_json_object(spark, broken):
    envelope = '{"op_type":"I","pos":"1","after":{"ID":%s}}'
    value = broken.replace("{0}", envelope % "1") if "{0}" in broken else envelope % broken
    rows = [("t", 0, i, v.encode()) for i, v in enumerate([envelope % "1.50", envelope % '"a\\u00e9"', value])]
    raw = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").withColumn("timestamp", F.current_timestamp())
    got = {r.offset: (r.key_text, r.reject_reason) for r in decode_changes(raw, {"t": ["ID"]}).collect()}
    assert got == {0: ("1.50", None), 1: ("aé", None), 2: (None, "malformed")}
