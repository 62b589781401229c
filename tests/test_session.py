"""Scratch tables and shuffle files: what stays and what goes; all rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from rowtide.session import SHUFFLE_CLEANUP_CONF, materialize, temporary_tables


def _folder(table):
    return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))


def test_only_lasting_tables_outlive_their_block(spark):
    before = materialize(spark.range(3))
    with temporary_tables(spark):
        outer = materialize(spark.range(4))
        with temporary_tables(spark):
            passing = _folder(materialize(spark.range(5)))
            handed_on = materialize(spark.range(6), lasting=True)
        assert not os.path.exists(passing)
        assert handed_on.count() == 6 and outer.count() == 4
        folders = [_folder(outer), _folder(handed_on)]
        result = materialize(outer.join(handed_on, "id"), lasting=True)
    assert not any(map(os.path.exists, folders))
    assert (result.count(), before.count()) == (4, 3)


def test_a_failing_block_leaves_no_tables(spark):
    with pytest.raises(ValueError, match="stop"), temporary_tables(spark):
        folder = _folder(materialize(spark.range(2)))
        raise ValueError("stop")
    assert not os.path.exists(folder)


def test_a_written_table_leaves_no_shuffle_files(spark):
    def shuffle_files():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    setting = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    rows = sorted(counts.collect())
    before = shuffle_files()
    assert before
    table = materialize(counts)
    assert shuffle_files() <= before
    assert sorted(table.collect()) == sorted(counts.collect()) == rows  # the DataFrame behind it is still good
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) == setting
