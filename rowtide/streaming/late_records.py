"""Event-time windows that late records changed after they had closed.

A record is late when its window had closed before it came: when an earlier record of its
partition was stamped later than the window's end by the allowed delay or more.  The stream
keeps late records in a side table (``late=true``), next to the ones that came in time, so
nothing is lost however late it is.  A closed window is read from both.

The latest stamp so far is kept per partition and batch.  As in any topic, records of a
partition land in the order of their offsets; replays may land again at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RECORDS, MARKS = "records", "marks"
#: Offsets of a partition that are ordered together, so that no partition is ordered in one task.
BLOCK_OFFSETS = 1 << 18


def _with_latest_before(records: DataFrame, block_offsets: int) -> DataFrame:
    """Each record with ``latest``: the greatest stamp among the given records of its partition with smaller offsets."""
    blocks = records.withColumn("block", F.floor(F.col("offset") / block_offsets))
    earlier = (Window.unboundedPreceding, -1)
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(*earlier)
    ends = (blocks.groupBy("partition", "block").agg(F.max("timestamp").alias("end"))
            .select("partition", "block", F.max("end").over(before).alias("before")))
    within = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(*earlier)
    return (blocks.join(ends, ["partition", "block"])
            .withColumn("latest", F.greatest("before", F.max("timestamp").over(within))).drop("block", "before"))


def collect_windows(stream: DataFrame, output: str, checkpoint: str, seconds: int = 20, delay_seconds: int = 60,
                    available_now: bool = False, block_offsets: int = BLOCK_OFFSETS) -> StreamingQuery:
    """Sort the records of a stream (partition, offset, timestamp) into windows, the late ones apart."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.select("partition", "offset", "timestamp").dropDuplicates(["partition", "offset"])
        marks = (spark.read.schema("partition int, latest timestamp, batch_id long").parquet(f"{output}/{MARKS}")
                 .where(F.col("batch_id") < F.lit(batch_id)).groupBy("partition").agg(F.max("latest").alias("mark")))
        window = F.window("timestamp", f"{seconds} seconds")
        latest = F.greatest("latest", "mark")
        late = F.coalesce(F.col("window.end") <= latest - F.make_dt_interval(secs=F.lit(delay_seconds)), F.lit(False))
        sorted_in = (_with_latest_before(records, block_offsets).join(F.broadcast(marks), "partition", "left")
                     .withColumn("window", window)
                     .select("partition", "offset", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                             late.alias("late")))
        sorted_in.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("late").parquet(
            f"{output}/{RECORDS}/batch_id={batch_id}")
        ends = records.groupBy("partition").agg(F.max("timestamp").alias("latest"))  # one row per partition
        ends.coalesce(1).write.mode("overwrite").parquet(f"{output}/{MARKS}/batch_id={batch_id}")

    _start_marks(stream.sparkSession, output)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{seconds} seconds")
    return writer.start()


def _start_marks(spark: SparkSession, output: str) -> None:
    """An empty table of marks, so that the first batch finds one."""
    spark.createDataFrame([], "partition int, latest timestamp").write.mode("overwrite").parquet(f"{output}/{MARKS}/batch_id=-1")


def read_corrections(spark: SparkSession, output: str) -> DataFrame:
    """Windows with late records: partition, window_start, window_end, on_time and late, their offsets ascending."""
    records = spark.read.schema("partition int, offset long, window_start timestamp, window_end timestamp, batch_id long, late boolean"
                                ).parquet(f"{output}/{RECORDS}")
    window = ["partition", "window_start", "window_end"]
    changed = records.where("late").select(*window).distinct()
    # a record that came in time and was replayed later is not late
    once = records.join(changed, window, "left_semi").groupBy(*window, "offset").agg(F.min("late").alias("late"))
    lists = once.groupBy(*window).agg(*[F.array_sort(F.collect_list(F.when(F.col("late") == wanted, F.col("offset")))).alias(name)
                                        for name, wanted in (("on_time", False), ("late", True))])
    return lists.where(F.size("late") > 0)
