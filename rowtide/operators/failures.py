"""Failed search-index writes: deciding to retry, ignore or fail from the cause chain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RETRY = "retry"
IGNORE = "ignore"
FAIL = "fail"
# A rejection by the server's busy write queue can be retried; a socket
# timeout is tolerated; anything else stops the job.
REJECTED_CLASS = "EsRejectedExecutionException"
TIMEOUT_CLASS = "SocketTimeoutException"


class BulkWriteFailed(RuntimeError):
    """Raised when failed actions include one that must stop the job."""


def cause_class(entry: Column) -> Column:
    """The class of a cause entry: its text before the first ': ', or all of it."""
    return F.substring_index(entry, ": ", 1)


def disposition(causes: Column) -> Column:
    """'retry' if any cause class ends with the rejection class, else 'ignore' for a
    socket timeout anywhere in the chain, else 'fail' (an empty chain included)."""

    def has(suffix: str) -> Column:
        return F.coalesce(F.exists(causes, lambda c: cause_class(c).endswith(suffix)), F.lit(False))

    return F.when(has(REJECTED_CLASS), F.lit(RETRY)).when(has(TIMEOUT_CLASS), F.lit(IGNORE)).otherwise(F.lit(FAIL))


def classify_failures(failed: DataFrame) -> DataFrame:
    return failed.select("action_id", disposition(F.col("causes")).alias("disposition"))


def dispatch_failures(failed: DataFrame) -> DataFrame:
    """Return the actions to re-send; raise if any failure must stop the job."""
    classified = failed.withColumn("disposition", disposition(F.col("causes")))
    fatal = classified.where(F.col("disposition") == F.lit(FAIL)).select("action_id").head(1)
    if fatal:
        raise BulkWriteFailed(f"bulk action {fatal[0]['action_id']} failed and cannot be retried")
    return classified.where(F.col("disposition") == F.lit(RETRY)).drop("disposition")


def resend_requests(failed: DataFrame, documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One request per document with a rejected write, holding the document as it now stands.

    A failed write keeps no body, and later changes may have gone through, so the
    whole document is indexed again; sending it twice does no harm.  A document
    that does not exist needs no request ('none').
    """
    rejected = failed.where(disposition(F.col("causes")) == F.lit(RETRY)).groupBy("index_name", "doc_id").agg(
        F.count(F.lit(1)).alias("failures"))
    bodies = documents.select(F.col("id").alias("doc_id"),
                              F.create_map(*[x for f in fields for x in (F.lit(f), F.col(f))]).alias("body"))
    request = F.when(F.col("body").isNotNull(), F.lit("index")).otherwise(F.lit("none"))
    return rejected.join(bodies, "doc_id", "left").select("index_name", "doc_id", "failures",
                                                          request.alias("request"), "body")
