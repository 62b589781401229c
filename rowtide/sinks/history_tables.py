"""Keyed history tables: upsert, delete and append jobs add commits.

``history`` names a folder of Parquet files or a catalog table.  Expiry gives a catalog
table new files, so jobs on a history that is ever expired must name the table.  It holds the table's columns plus ``commit_id, commit_ts,
operation, app_id``; every job appends one commit per batch and never
rewrites earlier files.  Reads (current state, as-of, incremental) live in
:mod:`rowtide.operators.history`.  Rerunning a batch appends rows with the
same commit id and values, which leaves every read unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from rowtide.operators import history as h
from rowtide.session import materialize, new_work_path


def _data_columns(batches: DataFrame, exclude: Sequence[str | None]) -> list[str]:
    return [c for c in batches.columns if c not in set(exclude)]


def _app_id(spark: SparkSession, app_id: str | None) -> str:
    return app_id or spark.sparkContext.applicationId


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.parquet(history) if _is_folder(history) else spark.table(history)


def _is_folder(history: str) -> bool:
    return "/" in history


def _append(rows: DataFrame, history: str) -> None:
    if _is_folder(history):
        rows.write.mode("append").parquet(history)
    else:
        rows.select(rows.sparkSession.table(history).columns).write.insertInto(history)


def upsert_into(
    spark: SparkSession,
    history: str,
    batches: DataFrame,
    record_key: str,
    partition_field: str,
    precombine: str,
    batch_col: str,
    batch_ts_col: str,
    app_id: str | None = None,
    tie_breaker: str | None = None,
    data_columns: Sequence[str] | None = None,
) -> None:
    """Append one upsert commit per batch to the history in ``history``.

    Identity is (partition_field, record_key).  Within a batch the row with
    the greatest ``precombine`` (then ``tie_breaker``) wins; between batches
    the later commit wins when the table is read.
    """
    columns = list(data_columns or _data_columns(batches, [batch_col, batch_ts_col, tie_breaker]))
    rows = h.upsert_commits(batches, [partition_field, record_key], precombine, columns, batch_col,
                            batch_ts_col, _app_id(spark, app_id), tie_breaker=tie_breaker)
    _append(rows, history)


def delete_from(
    spark: SparkSession,
    history: str,
    requests: DataFrame,
    record_key: str,
    partition_field: str,
    precombine: str,
    batch_col: str,
    batch_ts_col: str,
    data_columns: Sequence[str],
    app_id: str | None = None,
) -> None:
    """Append one delete commit per request batch for the identities that are live.

    The delete rows are computed from the history as it is before the
    append and staged first, because the append writes into the folder that
    the computation reads.
    """
    rows = h.delete_commits(read_history(spark, history), requests, [partition_field, record_key], precombine,
                            list(data_columns), batch_col, batch_ts_col, _app_id(spark, app_id))
    _append(materialize(rows, "history-deletes"), history)


def delete_where(
    spark: SparkSession,
    history: str,
    condition: Column,
    record_key: str,
    partition_field: str,
    precombine: str,
    data_columns: Sequence[str],
    app_id: str | None = None,
) -> None:
    """Append one delete commit for the current records that meet ``condition``."""
    rows = h.predicate_delete_commit(read_history(spark, history), condition, [partition_field, record_key],
                                     precombine, list(data_columns), _app_id(spark, app_id))
    _append(materialize(rows, "history-deletes"), history)


def expire_history(spark: SparkSession, table: str, instant: str | int, record_key: str, partition_field: str,
                   precombine: str, location: str | None = None) -> None:
    """Shorten the history in catalog table ``table`` up to ``instant``.

    The shortened history is written whole to ``location``, a new folder (by
    default in the shared work folder); only then does the table point to it.
    Readers thus see the old history or the new one.  The old files stay for
    the operator to remove.  If a commit arrives meanwhile, the table stays as it is
    and this raises an error; run it again.
    """
    location = location or new_work_path(spark, "expired-history")
    files = set(spark.table(table).inputFiles())
    shortened = h.expired(spark.table(table), instant, [partition_field, record_key], precombine)
    shortened.write.parquet(location)
    spark.catalog.refreshTable(table)
    if set(spark.table(table).inputFiles()) != files:
        raise RuntimeError(f"{table} got new commits while its history was shortened")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def append_batches(
    spark: SparkSession,
    history: str,
    batches: DataFrame,
    batch_col: str,
    batch_ts_col: str,
    app_id: str | None = None,
) -> None:
    """Append each batch as one 'append' commit, without removing duplicates."""
    columns = _data_columns(batches, [batch_ts_col])
    rows = h.append_commits(batches, batch_col, batch_ts_col, _app_id(spark, app_id), columns)
    _append(rows, history)
