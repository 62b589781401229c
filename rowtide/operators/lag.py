"""Replication lag: how far record stamps trail the source commit times of their changes.

Each change envelope carries the commit time at the source (``op_ts``, UTC
text ``yyyy-MM-dd HH:mm:ss.ffffff``); the record's own timestamp says when
the topic received it.  Their difference, per topic partition and commit
hour, sizes the replication trigger and the event-time watermark, and a
negative lag flags records stamped before their commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def commit_micros(op_ts: Column) -> Column:
    """Epoch microseconds of a UTC commit time text; null when it is not a time."""
    return F.unix_micros(F.concat(F.regexp_replace(op_ts, " ", "T"), F.lit("Z")).try_cast("timestamp"))


def replication_lag(changes: DataFrame) -> DataFrame:
    """Per (topic, partition, commit hour): changes and their lag in microseconds.

    ``changes`` are decoded changes with ``op_ts`` (see
    ``decode_changes(keep_commit_time=True)``).  Columns: topic, partition,
    hour_start (null for unreadable commit times), changes, min_lag_us,
    max_lag_us, total_lag_us and stamped_before_commit.  Every measure is a
    sum, count, minimum or maximum, so the groups are combined map-side and
    a busy partition never gathers in one task.
    """
    commit = commit_micros(F.col("op_ts"))
    lag = F.unix_micros(F.col("timestamp")) - commit
    hour = F.timestamp_micros(F.floor(commit / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
    return changes.select("topic", "partition", hour.alias("hour_start"), lag.alias("_lag")).groupBy(
        "topic", "partition", "hour_start"
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("_lag").alias("min_lag_us"),
        F.max("_lag").alias("max_lag_us"),
        F.sum("_lag").alias("total_lag_us"),
        F.count(F.when(F.col("_lag") < 0, F.lit(1))).alias("stamped_before_commit"),
    )
