"""Keyed and versioned tables kept as an append-only commit history.

The history holds the user's columns plus ``commit_id``, ``commit_ts``,
``operation`` ('append', 'upsert' or 'delete') and ``app_id``.  A record's
identity is its partition value plus its record key.  Reads fold the history:

* snapshot: per identity the row of the latest commit holding it, ties inside
  a commit broken by the ordering (precombine) field, then deleted identities
  dropped;
* as-of: the same over commits up to an instant (inclusive);
* incremental: the same over commits after an instant, so only identities
  touched since then appear.

Each fold is one aggregation (``max_by`` over a struct), combined map-side,
so no identity's versions are gathered in one place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMMIT_COLUMNS = ["commit_id", "commit_ts", "operation", "app_id"]
APPEND = "append"
UPSERT = "upsert"
DELETE = "delete"
INSTANT_FORMAT = "%Y%m%d%H%M%S%f"


def instant_micros(instant: str | int) -> int:
    """An instant as epoch microseconds.

    Accepts 'yyyyMMddHHmmssSSS' text (UTC) or epoch milliseconds (13 digits).
    """
    text = str(instant)
    if len(text) == 17 and text.isdigit():
        parsed = dt.datetime.strptime(text[:14], "%Y%m%d%H%M%S").replace(tzinfo=dt.timezone.utc)
        return int(parsed.timestamp()) * 1_000_000 + int(text[14:]) * 1000
    if text.isdigit():
        return int(text) * 1000
    raise ValueError(f"not an instant: {instant!r}")


def instant_literal(instant: str | int) -> Column:
    return F.timestamp_micros(F.lit(instant_micros(instant)))


def latest_versions(
    history: DataFrame,
    identity: Sequence[str],
    precombine: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per identity, the row of the latest commit, then the greatest precombine value.

    Includes rows whose operation is 'delete'; see :func:`snapshot`.
    """
    columns = list(columns or history.columns)
    carried = list(dict.fromkeys([*columns, "operation"]))
    winner = F.max_by(
        F.struct(*[F.col(c) for c in carried]),
        F.struct(F.col("commit_ts"), F.col(precombine)),
    )
    folded = history.groupBy(*identity).agg(winner.alias("_v"))
    return folded.select(*[F.col(f"_v.{c}").alias(c) for c in carried])


def snapshot(
    history: DataFrame,
    identity: Sequence[str],
    precombine: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Current rows: latest version per identity, deleted identities removed."""
    columns = list(columns or history.columns)
    latest = latest_versions(history, identity, precombine, columns)
    return latest.where(F.col("operation") != F.lit(DELETE)).select(*columns)


def as_of(history: DataFrame, instant: str | int, identity: Sequence[str], precombine: str,
          columns: Sequence[str] | None = None) -> DataFrame:
    """State at an instant: only commits with commit_ts <= instant count."""
    upto = history.where(F.col("commit_ts") <= instant_literal(instant))
    return snapshot(upto, identity, precombine, columns)


def incremental(history: DataFrame, begin: str | int, identity: Sequence[str], precombine: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Identities changed after ``begin``, each in its latest live version."""
    after = history.where(F.col("commit_ts") > instant_literal(begin))
    return snapshot(after, identity, precombine, columns)


def commit_stamp(batch_key: Sequence[Column], app_id: str) -> Column:
    """A commit id derived from the batch, the same on every rerun of the batch."""
    return F.abs(F.xxhash64(F.lit(app_id), *batch_key))


def combine_batch(batch: DataFrame, identity: Sequence[str], precombine: str,
                  tie_breaker: str | None = None, batch_col: str | None = None) -> DataFrame:
    """Within each batch keep one row per identity: greatest precombine, then tie breaker."""
    group = ([batch_col] if batch_col else []) + list(identity)
    order = [F.col(precombine)] + ([F.col(tie_breaker)] if tie_breaker else [])
    cols = batch.columns
    picked = batch.groupBy(*group).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_r")
    )
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert_commits(
    batches: DataFrame,
    identity: Sequence[str],
    precombine: str,
    data_columns: Sequence[str],
    batch_col: str,
    batch_ts_col: str,
    app_id: str,
    tie_breaker: str | None = None,
) -> DataFrame:
    """Commit rows for upsert batches: one commit per batch at its batch time.

    Duplicates of an identity inside a batch are combined by the precombine
    field; between batches the later commit wins at read time.
    """
    combined = combine_batch(batches, identity, precombine, tie_breaker, batch_col)
    return combined.select(
        *data_columns,
        commit_stamp([F.lit(UPSERT), F.col(batch_col), F.col(batch_ts_col)], app_id).alias("commit_id"),
        F.col(batch_ts_col).alias("commit_ts"),
        F.lit(UPSERT).alias("operation"),
        F.lit(app_id).alias("app_id"),
    )


def delete_commits(
    history: DataFrame,
    requests: DataFrame,
    identity: Sequence[str],
    precombine: str,
    data_columns: Sequence[str],
    batch_col: str,
    batch_ts_col: str,
    app_id: str,
) -> DataFrame:
    """Delete commit rows, one commit per request batch.

    Each row repeats the identity's current values; identities that are not
    live produce no row, so deleting them changes nothing.
    """
    current = snapshot(history, identity, precombine, data_columns)
    wanted = requests.select(*identity, batch_col, batch_ts_col).distinct()
    hits = current.join(wanted, list(identity), "inner")
    return hits.select(
        *data_columns,
        commit_stamp([F.lit(DELETE), F.col(batch_col), F.col(batch_ts_col)], app_id).alias("commit_id"),
        F.col(batch_ts_col).alias("commit_ts"),
        F.lit(DELETE).alias("operation"),
        F.lit(app_id).alias("app_id"),
    )


def predicate_delete_commit(history: DataFrame, condition: Column, identity: Sequence[str], precombine: str,
                            data_columns: Sequence[str], app_id: str) -> DataFrame:
    """One delete commit for every current record that meets ``condition``.

    The condition sees current rows only, never older versions; a null result
    is no match.  The commit is stamped now, or just after the last commit if
    that lies ahead, so earlier reads still show the records.  Without a match
    there is no row, hence no commit.
    """
    last = history.agg(F.max(F.unix_micros("commit_ts"))).first()[0]
    micros = max(int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000), (last or 0) + 1)
    hits = snapshot(history, identity, precombine, history.columns).where(condition)
    return hits.select(
        *data_columns,
        commit_stamp([F.lit(DELETE), F.lit(micros)], app_id).alias("commit_id"),
        F.timestamp_micros(F.lit(micros)).alias("commit_ts"),
        F.lit(DELETE).alias("operation"),
        F.lit(app_id).alias("app_id"),
    )


def changes_between(history: DataFrame, begin: str | int, end: str | int, identity: Sequence[str],
                    precombine: str, columns: Sequence[str]) -> DataFrame:
    """Identities whose ``columns`` differ between the states at two instants, with old and new values.

    ``change`` is 'added', 'removed' or 'altered'.  Both states come from one
    aggregation: the old one keeps the latest version among the commits up to
    ``begin`` only.
    """
    order = F.struct("commit_ts", precombine)
    version = F.struct("operation", *columns)
    folded = history.where(F.col("commit_ts") <= instant_literal(end)).groupBy(*identity).agg(
        F.max_by(version, F.when(F.col("commit_ts") <= instant_literal(begin), order)).alias("_old"),
        F.max_by(version, order).alias("_new"),
    )

    def live(side: str) -> Column:
        return F.coalesce(F.col(f"{side}.operation") != F.lit(DELETE), F.lit(False))

    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    change = (F.when(live("_new") & ~live("_old"), F.lit("added"))
              .when(live("_old") & ~live("_new"), F.lit("removed"))
              .when(live("_old") & live("_new") & ~same, F.lit("altered")))
    return folded.select(
        *identity,
        change.alias("change"),
        *[F.when(live("_old"), F.col(f"_old.{c}")).alias(f"old_{c}") for c in columns],
        *[F.when(live("_new"), F.col(f"_new.{c}")).alias(f"new_{c}") for c in columns],
    ).where(F.col("change").isNotNull())


def expired(history: DataFrame, instant: str | int, identity: Sequence[str], precombine: str) -> DataFrame:
    """The history without what no read from ``instant`` on needs.

    Later rows stay as they are; of the rows up to the instant, only the
    version of each identity that was live then.
    """
    later = history.where(F.col("commit_ts") > instant_literal(instant))
    return as_of(history, instant, identity, precombine).unionByName(later)


def append_commits(batches: DataFrame, batch_col: str, batch_ts_col: str, app_id: str,
                   columns: Sequence[str]) -> DataFrame:
    """Rows of each batch as one 'append' commit, without deduplication."""
    return batches.select(
        *columns,
        commit_stamp([F.lit(APPEND), F.col(batch_col), F.col(batch_ts_col)], app_id).alias("commit_id"),
        F.col(batch_ts_col).alias("commit_ts"),
        F.lit(APPEND).alias("operation"),
        F.lit(app_id).alias("app_id"),
    )


def commits(history: DataFrame) -> DataFrame:
    """One row per commit: time, operation, application and row count."""
    return history.groupBy("commit_id").agg(
        F.min("commit_ts").alias("commit_ts"),
        F.min("operation").alias("operation"),
        F.min("app_id").alias("app_id"),
        F.count(F.lit(1)).alias("records"),
    )


def commit_summary(history: DataFrame) -> DataFrame:
    """Per commit: time, parent (previous commit), operation and summary map.

    History is linear, so every commit is an ancestor of the current one.
    The parent lookup orders the commit list, which holds one row per
    commit, not per record.
    """
    per_commit = commits(history)
    parent = F.lag("commit_id").over(Window.orderBy("commit_ts", "commit_id"))
    return per_commit.select(
        "commit_id",
        "commit_ts",
        parent.alias("parent_id"),
        "operation",
        F.lit(True).alias("is_current_ancestor"),
        F.create_map(
            F.lit("spark.app.id"), F.col("app_id"),
            F.lit("records"), F.col("records").cast("string"),
        ).alias("summary"),
    )


def commit_audit(history: DataFrame) -> DataFrame:
    """When each commit became current, its operation and writer, in time order."""
    summary = commit_summary(history)
    position = F.row_number().over(Window.orderBy("commit_ts", "commit_id"))
    return summary.select(
        position.cast("int").alias("position"),
        F.col("commit_ts").alias("made_current_at"),
        "operation",
        "commit_id",
        "is_current_ancestor",
        F.col("summary").getItem("spark.app.id").alias("app_id"),
    )


def first_commits(history: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` distinct commit times (UTC, yyyyMMddHHmmssSSS), oldest first."""
    micros = F.unix_micros("commit_ts")
    millis_floor = F.floor(micros / F.lit(1000)) * 1000
    wall = F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), F.timestamp_micros(millis_floor).cast("timestamp_ntz")
    )
    text = F.date_format(wall, "yyyyMMddHHmmssSSS")
    times = history.select(text.alias("commit_time")).distinct().orderBy("commit_time").limit(n)
    return times.select(
        F.row_number().over(Window.orderBy("commit_time")).cast("int").alias("position"),
        "commit_time",
    )


def file_inventory(table: DataFrame, partition_col: str) -> DataFrame:
    """Per commit of a file table: files added, rows, bytes and partition bounds.

    File names and sizes come from the scan's ``_metadata`` column; each
    commit writes new files, so files and commits nest.
    """
    per_file = table.select(
        "commit_id",
        F.col(partition_col).alias("_part"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_size"),
    ).groupBy("commit_id", "_file").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("_size").alias("_size"),
        F.min("_part").alias("_lo"),
        F.max("_part").alias("_hi"),
    )
    return per_file.groupBy("commit_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_rows").alias("rows"),
        F.sum("_size").alias("bytes"),
        F.min("_lo").alias("lower_name"),
        F.max("_hi").alias("upper_name"),
    )
