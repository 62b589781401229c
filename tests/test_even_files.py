"""Bulk loads into sorted files of even size, on export lines made up for the tests."""

from collections import Counter, defaultdict

import pytest

from rowtide.operators.bulkload import region_histogram
from rowtide.plans import bulk

CONFIG = [("made_up", name, i) for i, name in enumerate(["id", "name", "city"])]


def load(spark, tmp_path, ids):
    lines = spark.createDataFrame([("\u0001".join(["town " + str(i % 3), key, f"n{i}"]), i) for i, key in enumerate(ids)]
                                  + [("too\u0001many\u0001fields\u0001here", -1)], "line string, line_no int")
    config = spark.createDataFrame(CONFIG, "config_name string, column_name string, ordinal int")
    target = str(tmp_path / "cells")
    for _ in range(2):  # a rerun replaces the target
        bulk.load_lines_evenly(lines, config, "made_up", ["id"], target)
    assert spark.read.parquet(f"{target}_rejects").count() == 1
    return spark.read.parquet(target)


@pytest.mark.parametrize("ids", [["a"], [str(i) for i in range(40)], ["hot"] * 700 + [str(i) for i in range(700)],
                                 [str(i % 50) for i in range(900)]])
def test_files_are_even_sorted_and_disjoint(spark, tmp_path, ids):
    cells = load(spark, tmp_path, ids)
    files = defaultdict(list)
    rows = cells.withColumn("path", cells["_metadata.file_path"]).withColumn("place", cells["_metadata.row_index"]).collect()
    for r in sorted(rows, key=lambda r: (r.path, r.place)):
        files[r.bucket, r.file_no].append((r.row_key, r.qualifier))
    assert len(rows) == 3 * len(ids) == sum(map(len, files.values()))
    assert max(map(len, files.values())) <= max(len(rows) / 100, 1) and len(files) <= 210
    assert len({r.path for r in rows}) == len(files) and all(f == sorted(f) for f in files.values())
    for bucket in {b for b, _ in files}:
        own = [files[k] for k in sorted(k for k in files if k[0] == bucket)]
        assert all(a[-1] <= b[0] for a, b in zip(own, own[1:]))
        assert [n for b, n in sorted(files) if b == bucket] == list(range(len(own)))
    assert Counter(r.value for r in rows if r.qualifier == "ID") == Counter(ids)


def test_histogram_splits_a_given_key_range(spark):
    keys = ["00000000_a", "00000010_b", "00000017_c", "0000001f_d", "00000020_e", "not hexadecimal", None]
    found = region_histogram(spark.createDataFrame([(k,) for k in keys], "row_key string"), 2, start=0x10, end=0x1F).collect()
    assert sorted(map(tuple, found)) == [(0, "00000010", "00000017", 2), (1, "00000018", "0000001f", 1)]
