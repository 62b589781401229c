"""Streaming replication: each stream, run to the end of the log, equals the batch result."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from rowtide.plans import cdc
from tests.helpers import tables_dir

TOPIC = "ogg.crm.customer"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = tables_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def records(folder):
    return pq.read_table(os.path.join(folder, "change_log.parquet")).to_pylist()


def _split_log(spark, folder, parts):
    from pyspark.sql import functions as F

    from rowtide.session import new_work_path

    src = new_work_path(spark, "split-log")
    raw = spark.read.parquet(os.path.join(folder, "change_log.parquet"))
    for k in range(parts):
        raw.where(F.pmod(F.col("offset"), F.lit(parts)) == F.lit(k)).coalesce(1).write.mode("append").parquet(src)
    return src


def test_kafka_reader_needs_its_connector(spark):
    from rowtide.sources.changes import kafka_record_stream

    # Made-up broker address; nothing connects because the connector is absent here.
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_record_stream(spark, "broker.invalid:9092", TOPIC, start_ms=cdc.REPLICATION_START_MS)
