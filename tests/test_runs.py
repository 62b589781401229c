"""Several runs into one table, and the stored table of orphans, on the change log cut into files."""

import pytest
from pyspark.sql import functions as F
from rowtide.plans import cdc
from rowtide.session import new_work_path
from tests.helpers import tables_dir

TOPIC = cdc.CUSTOMER_TOPIC


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def log(spark):
    """Four folders of records dealt out at random, so that updates often land before the insert they follow."""
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/change_log.parquet").where(F.col("topic") == TOPIC)
    root = new_work_path(spark, "cut-log")
    for part in range(4):
        raw.where(F.pmod(F.hash("offset", "partition"), F.lit(4)) == part).coalesce(1).write.parquet(f"{root}/{part}")
    return root


def test_state_has_one_shuffle_after_decoding(spark):
    plan = cdc.wide_row_state(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("from_json")
