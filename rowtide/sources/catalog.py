"""Catalog tables read by name, as the table bulk load and the warehouse jobs read them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def catalog_scan(spark: SparkSession, table: str, columns: Sequence[str] | None = None,
                 where: str | None = None) -> DataFrame:
    """Rows of catalog table ``table``, optionally filtered and narrowed to ``columns``.

    The filter and the column list sit directly on the scan, so a Parquet or
    partitioned table reads only the needed columns and partitions.
    """
    df = spark.table(table)
    if where:
        df = df.where(where)
    return df.select(*columns) if columns else df
