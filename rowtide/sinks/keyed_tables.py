"""Very large warehouse tables kept organised by key, so that small deltas merge without moving them.

The table is bucketed and sorted by its key.  A merge shuffles only the delta, to
the buckets that its keys belong to, and joins it there bucket by bucket.  The
merged table is written as new files, and only then does the catalog point to them:
readers see the table before or after the merge.  The old files stay for the operator
to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import new_work_path

DEFAULT_BUCKETS = 200


def write_keyed_table(rows: DataFrame, table: str, key: str, buckets: int = DEFAULT_BUCKETS, location: str | None = None) -> None:
    """Create ``table`` with the rows, bucketed and sorted by ``key``; ``rows`` has one row per key.

    Choose ``buckets`` so that each holds what one task can sort; they stay the same for later merges.
    """
    location = location or new_work_path(rows.sparkSession, "keyed-table")
    _write(rows.repartition(buckets, key), table, key, buckets, location)


def _write(rows: DataFrame, table: str, key: str, buckets: int, location: str) -> None:
    rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", location).saveAsTable(table)


def bucket_count(spark: SparkSession, table: str) -> int:
    """The number of buckets that the catalog holds for ``table``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    if described is None:
        raise ValueError(f"{table} is not organised by key; create it with write_keyed_table")
    return int(described["data_type"])


def merged_by_key(base: DataFrame, delta: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Base rows with those of the delta in their place: one row per key.

    Of delta rows with the same key the one that is greatest by ``order`` counts, nulls being least.  It
    replaces the base row whole, whatever that holds.  Delta rows without a key are left out.
    """
    newest = (delta.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
              .agg(F.max(F.struct(*order, *[c for c in base.columns if c not in order])).alias("_new")))
    both = base.join(newest, F.col(key) == F.col("_key"), "full_outer")
    return both.select(*[F.when(F.col("_key").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in base.columns])


def merge_into_keyed_table(delta: DataFrame, table: str, key: str, order: Sequence[str], rejects: str,
                           location: str | None = None) -> None:
    """Merge ``delta`` into a table made by :func:`write_keyed_table`; delta rows without a key go to ``rejects``.

    Merging the same delta again changes nothing.
    """
    spark = delta.sparkSession
    location = location or new_work_path(spark, "keyed-table")
    delta.where(F.col(key).isNull()).write.mode("overwrite").parquet(rejects)
    merged = merged_by_key(spark.table(table), delta, key, order)
    built = f"{table}__merged_{uuid.uuid4().hex[:8]}"
    _write(merged, built, key, bucket_count(spark, table), location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    spark.sql(f"DROP TABLE {built}")  # its entry only: the files now belong to the table
