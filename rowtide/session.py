"""Session-level helpers: where jobs keep their scratch output and how tables are found.

Jobs that write (sinks, streaming checkpoints, catalog tables) put their files
under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
must point at shared storage, because executors and a restarted driver have to
see the same files.  Only a local session without the setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
#: Whether Spark removes a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders written inside each open ``temporary_tables`` block, the innermost block last.
_temporary: ContextVar[tuple[list[str], ...]] = ContextVar("temporary", default=())


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not base:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="rowtide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared work folder."""
    return f"{shared_dir(spark)}/rowtide/{name}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, name: str = "work") -> str:
    """Create a fresh catalog database stored under the shared work folder."""
    db = f"rowtide_{name}_{uuid.uuid4().hex[:10]}"
    location = new_work_path(spark, f"db-{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    return db


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet file or folder per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(tables_dir: str, name: str) -> str:
    """Where a stream finds table ``name``, be it one file or a folder of files.

    A stream takes a plain path for a folder; a pattern may match a file too.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-spread ``df`` on ``cols`` over the session's number of shuffle partitions.

    For CPU-heavy work per row after a scan, whose tasks follow the layout of
    the files.  The partition count is explicit, so adaptive execution keeps
    it, and a later aggregation on the same columns reuses the partitioning.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes inside this block when the block ends.

    A result that is read after the block must be written with ``lasting=True``,
    since DataFrames read their tables only when an action runs.  In nested
    blocks such a result lasts until the next outer block ends.
    """
    written: list[str] = []
    token = _temporary.set((*_temporary.get(), written))
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def materialize(df: DataFrame, name: str = "stage", lasting: bool = False) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage: later readers see exactly the rows that were
    written, even after an executor loss.  Used where a result holds random
    values (UUIDs, random key suffixes) that two consumers must see
    identically, where a job overwrites the table it read, or where one
    result feeds several writes.  Unlike an eager ``checkpoint()``, which
    runs its input once to count it and again to save it, this computes the
    input once.  Once the table is written, the shuffle files behind it are
    removed.  The table itself stays, unless a :func:`temporary_tables` block
    is open; ``lasting`` keeps it beyond the innermost one.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    blocks = _temporary.get()[:-1] if lasting else _temporary.get()
    if blocks:
        blocks[-1].append(path)
    with _shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
