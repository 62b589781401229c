"""Raw change records: the transport schema, batch and stream readers, start points.

A message topic delivers records with a fixed transport schema.  Where a
Kafka connector is available, ``readStream.format("kafka")`` yields exactly
these columns.  Here the records land as Parquet files in a folder, which the
file stream source reads incrementally with the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read stored raw records (a Parquet file or folder) as a batch."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_record_stream(
    spark: SparkSession,
    folder: str,
    topic: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landing folder of raw records as an unbounded stream.

    ``file_glob`` limits the files picked up (e.g. one table file in a shared
    folder); ``topic`` keeps one topic.  Progress is tracked by the checkpoint
    of whichever query consumes the stream.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    if topic is not None:
        stream = stream.where(F.col("topic") == F.lit(topic))
    return stream


def kafka_record_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    start_ms: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic as an unbounded stream of raw records (needs the Kafka connector).

    With ``start_ms`` every partition starts at its first record stamped at
    or after that time (later records with older stamps are kept), the
    broker-side form of :func:`start_offsets`; otherwise at the earliest
    offset.  Extra ``options`` (security settings, ``maxOffsetsPerTrigger``)
    pass through to the source.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
    )
    if start_ms is not None:
        reader = reader.option("startingTimestamp", str(start_ms)).option(
            "startingOffsetsByTimestampStrategy", "latest")  # a partition without such a record yet starts at its next one
    else:
        reader = reader.option("startingOffsets", "earliest")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*RAW_COLUMNS)


def start_offsets(records: DataFrame, start_ms: int) -> DataFrame:
    """Per (topic, partition): the smallest offset stamped at or after ``start_ms``.

    This is the lookup a broker answers for a timestamp start; a partition
    with no such record has no row.  The result holds one row per partition.
    """
    start = F.timestamp_millis(F.lit(start_ms))
    return (
        records.where(F.col("timestamp") >= start)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("start_offset"))
    )


def before_timestamp(records: DataFrame, starts: DataFrame) -> DataFrame:
    """The records that :func:`from_timestamp` leaves out: all of a partition without a start offset."""
    joined = records.join(F.broadcast(starts), ["topic", "partition"], "left")
    return joined.where(F.col("start_offset").isNull() | (F.col("offset") < F.col("start_offset"))).select(*RAW_COLUMNS)


def from_timestamp(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset, later stamps before start included.

    ``starts`` holds one row per topic partition, so it is bounded by the
    topic's partition count and is broadcast.
    """
    joined = records.join(F.broadcast(starts), ["topic", "partition"], "inner")
    return joined.where(F.col("offset") >= F.col("start_offset")).select(*RAW_COLUMNS)
