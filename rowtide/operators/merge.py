"""Warehouse merges: replacing rows by key, keeping one row per key, touched partitions.

A delta (new and changed rows) is merged into a base table by key.  The
operators here are plain DataFrame compositions; the partition-aware merge
rewrites only the partitions that the delta mentions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_partitions(delta: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Distinct partition values present in a delta (exact text comparison)."""
    return delta.select(*partition_cols).distinct()


def partition_values(delta: DataFrame, partition_col: str) -> list:
    """The delta's distinct values of one partition column.

    They are as many as the partitions that a merge rewrites, which the
    driver lists anyway when it plans a scan or a partitioned write.
    """
    return [r[0] for r in distinct_partitions(delta, [partition_col]).collect()]


def touched_partitions(base: DataFrame, delta: DataFrame, partition_col: str) -> DataFrame:
    """Rows of ``base`` in the partitions that ``delta`` mentions.

    The filter is a list of literals, so on a partitioned table the scan
    skips untouched partitions (PartitionFilters), and on plain files it is
    pushed into the Parquet reader.
    """
    values = partition_values(delta, partition_col)
    return base.where(F.col(partition_col).isin(values)) if values else base.limit(0)


def replace_by_key(base: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Base rows whose key no delta row has, plus every delta row.

    Only the delta's distinct non-null keys take part in the anti join, so a
    hot key is folded before the shuffle.  Base rows with a null key are
    kept (they can match nothing).
    """
    keys = list(keys)
    delta_keys = delta.select(*keys).dropna(subset=keys).distinct()
    kept = base.join(delta_keys, keys, "left_anti")
    return kept.unionByName(delta.select(*base.columns))


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that do not occur in ``b`` (nulls compare equal).

    Both sides are made distinct before the anti join; a distinct is an
    aggregation combined map-side, so many copies of one row on either side
    shrink to one per task before the shuffle instead of meeting in one task.
    """
    return a.subtract(b.distinct())


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """One row per key: the first row in ``order`` (null keys form one group).

    ``order`` is a list of columns, each compared ascending with nulls first;
    build descending parts with :func:`descending`.  The choice is an
    aggregation (``min_by`` over a struct), which is combined map-side, so a
    hot key does not land whole in one task.
    """
    keys = list(keys)
    cols = df.columns
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_row")
    )
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def descending(col: Column, data_type: str) -> Column:
    """An ascending-comparable form of a timestamp or number in descending order."""
    t = data_type.lower()
    if t == "timestamp":
        return -F.unix_micros(col)
    if t in ("int", "bigint", "smallint", "tinyint", "double", "float") or t.startswith("decimal"):
        return -col
    raise ValueError(f"descending order is not supported for {data_type}")
