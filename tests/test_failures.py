"""Failed index writes: re-send retries, stop on a failure that cannot be retried."""

import os

import pytest
from pyspark.sql import functions as F

from rowtide.operators.failures import FAIL, RETRY, BulkWriteFailed, disposition, dispatch_failures
from tests.helpers import tables_dir


@pytest.fixture(scope="module")
def failures(spark):
    folder = tables_dir("sf0.01")
    if not os.path.isdir(folder):
        pytest.skip("no sf0.01 tables")
    return spark.read.parquet(os.path.join(folder, "bulk_failures.parquet"))


def test_a_fatal_failure_stops_the_job(failures):
    assert failures.where(disposition(F.col("causes")) == F.lit(FAIL)).count() > 0
    with pytest.raises(BulkWriteFailed):
        dispatch_failures(failures)


def test_without_fatal_failures_the_retries_come_back(failures):
    survivable = failures.where(disposition(F.col("causes")) != F.lit(FAIL))
    resend = dispatch_failures(survivable)
    expected = {r["action_id"] for r in survivable.where(disposition(F.col("causes")) == F.lit(RETRY)).collect()}
    assert {r["action_id"] for r in resend.collect()} == expected and expected
    assert resend.columns == failures.columns
