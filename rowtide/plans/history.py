"""Jobs over the profile table's commit history (profile_history) and its incoming
batches (profile_updates).

Identity is (name, uid): ``name`` is the partition value and ``uid`` the
record key; ``ts`` (13-digit epoch milliseconds as text) orders versions
inside a commit.  Writes append new commits to a history folder in the
shared work folder; the table is the given history plus those commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import history as h
from rowtide.session import new_work_path, read_table, scratch_database, table_path, table_stream_path
from rowtide.sinks.history_tables import expire_history, read_history, upsert_into
from rowtide.streaming.commit_feed import feed_changes

IDENTITY = ["name", "uid"]
PRECOMBINE = "ts"
# What tells apart a commit's rows for one record: the greatest counts.
FEED_ORDER = ["ts", "update_time", "addr"]
DATA_COLUMNS = ["uid", "name", "addr", "update_time", "ts"]
READ_COLUMNS = [*DATA_COLUMNS, "commit_id", "commit_ts"]
HISTORY_COLUMNS = [*DATA_COLUMNS, *h.COMMIT_COLUMNS]
# Read points of the as-of and incremental jobs, as yyyyMMddHHmmssSSS (UTC).
AS_OF_INSTANT = "20250315000000000"
INCREMENTAL_BEGIN = "20250320000000000"
# The two instants whose states are compared, and the one up to which the history is shortened.
COMPARED_INSTANTS = ("20250310000000000", "20250325000000000")
EXPIRY_INSTANT = "20250315000000000"


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_history").select(*HISTORY_COLUMNS)


def profile_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_updates")


def snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of the profile table: latest version per identity, deletes removed."""
    return h.snapshot(profile_history(spark, tables_dir), IDENTITY, PRECOMBINE, READ_COLUMNS)


def as_of_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile table as it stood at a fixed instant."""
    return h.as_of(profile_history(spark, tables_dir), AS_OF_INSTANT, IDENTITY, PRECOMBINE, READ_COLUMNS)


def incremental_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile records changed after a fixed commit time, each in its latest live version."""
    return h.incremental(profile_history(spark, tables_dir), INCREMENTAL_BEGIN, IDENTITY, PRECOMBINE,
                         READ_COLUMNS)


def _append(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Append commit rows to a new history folder and read them back."""
    path = new_work_path(spark, name)
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the upsert batches as one commit each, then read the current state."""
    batches = profile_updates(spark, tables_dir).where(F.col("op") == F.lit(h.UPSERT))
    path = new_work_path(spark, "profile-upserts")
    upsert_into(spark, path, batches, "uid", "name", PRECOMBINE, "batch_no", "batch_ts",
                tie_breaker="row_no", data_columns=DATA_COLUMNS)
    table = profile_history(spark, tables_dir).unionByName(read_history(spark, path).select(*HISTORY_COLUMNS))
    return h.snapshot(table, IDENTITY, PRECOMBINE, [*DATA_COLUMNS, "commit_ts"])


def keyed_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the delete requests as one delete commit per batch, then read the state."""
    app_id = spark.sparkContext.applicationId
    base = profile_history(spark, tables_dir)
    requests = profile_updates(spark, tables_dir).where(F.col("op") == F.lit(h.DELETE))
    rows = h.delete_commits(base, requests, IDENTITY, PRECOMBINE, DATA_COLUMNS, "batch_no", "batch_ts", app_id)
    appended = _append(spark, rows, "profile-deletes")
    table = base.unionByName(appended.select(*HISTORY_COLUMNS))
    return h.snapshot(table, IDENTITY, PRECOMBINE, READ_COLUMNS)


def predicate_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete placeholder and outdated profiles in one commit, then read the current state."""
    base = profile_history(spark, tables_dir)
    unwanted = (F.col("name") == F.lit("name")) | (F.col("update_time") < F.lit("2025-03-10 00:00:00"))
    rows = h.predicate_delete_commit(base, unwanted, IDENTITY, PRECOMBINE, DATA_COLUMNS,
                                     spark.sparkContext.applicationId)
    table = base.unionByName(_append(spark, rows, "profile-deletes").select(*HISTORY_COLUMNS))
    return h.snapshot(table, IDENTITY, PRECOMBINE, READ_COLUMNS)


def keyed_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles added, removed and altered between two instants, with old and new values."""
    return h.changes_between(profile_history(spark, tables_dir), *COMPARED_INSTANTS, IDENTITY, PRECOMBINE,
                             ["addr", "update_time", "ts"])


def commit_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes of every commit of the profile table, from a stream over its history."""
    root = new_work_path(spark, "commit-feed")
    schema = read_table(spark, tables_dir, "profile_history").schema
    history = spark.readStream.schema(schema).parquet(table_stream_path(tables_dir, "profile_history"))
    query = feed_changes(history, IDENTITY, FEED_ORDER, f"{root}/changes", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/changes").select("commit_id", "commit_ts", *IDENTITY, "change", "addr", "update_time", "ts")


def history_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shorten the profile history up to an instant; every later read stays the same."""
    table = f"{scratch_database(spark, 'expiry')}.profile_history"
    spark.catalog.createTable(table, path=table_path(tables_dir, "profile_history"), source="parquet")
    expire_history(spark, table, EXPIRY_INSTANT, "uid", "name", PRECOMBINE)
    return spark.table(table).select(*HISTORY_COLUMNS)


def appends_between(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Append every batch as an 'append' commit, then read the first three batches' rows back.

    The read covers commits after the last commit of the original history
    (exclusive) up to the commit of the third smallest batch (inclusive).
    """
    app_id = spark.sparkContext.applicationId
    base = profile_history(spark, tables_dir)
    updates = profile_updates(spark, tables_dir)
    cols = ["batch_no", "row_no", *DATA_COLUMNS]
    rows = h.append_commits(updates, "batch_no", "batch_ts", app_id, cols)
    appended = _append(spark, rows, "profile-appends")
    table = base.unionByName(appended, allowMissingColumns=True)
    start = base.agg(F.max("commit_ts")).first()[0]
    ends = (appended.select("batch_no", "commit_ts").distinct()
            .orderBy("batch_no").limit(batches).agg(F.max("commit_ts")).first()[0])
    if ends is None:
        return table.limit(0).select(*cols)
    window = (F.col("commit_ts") > F.lit(start)) & (F.col("commit_ts") <= F.lit(ends))
    return table.where(window & (F.col("operation") == F.lit(h.APPEND))).select(*cols)


def commit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per commit with its time, parent, operation and summary."""
    return h.commit_summary(profile_history(spark, tables_dir))


def commit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each commit in time order with when it became current, its operation and writer."""
    return h.commit_audit(profile_history(spark, tables_dir))


def first_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 commit times, oldest first."""
    return h.first_commits(profile_history(spark, tables_dir), 50)


# Expected-result SQL (DuckDB) stating what each history read returns.
_LATEST = """
SELECT uid, name, addr, update_time, ts, commit_id, commit_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY name, uid ORDER BY commit_ts DESC, ts DESC) AS rn
  FROM profile_history {where})
WHERE rn = 1 AND operation <> 'delete'
"""
SNAPSHOT_READ_SQL = _LATEST.format(where="")
AS_OF_READ_SQL = _LATEST.format(where="WHERE commit_ts <= TIMESTAMPTZ '2025-03-15 00:00:00+00'")
INCREMENTAL_READ_SQL = _LATEST.format(where="WHERE commit_ts > TIMESTAMPTZ '2025-03-20 00:00:00+00'")
KEYED_UPSERT_SQL = """
WITH b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_no, name, uid ORDER BY ts DESC, row_no DESC) AS rn
    FROM profile_updates WHERE op = 'upsert')
  WHERE rn = 1),
all_rows AS (
  SELECT uid, name, addr, update_time, ts, commit_ts, operation FROM profile_history
  UNION ALL SELECT uid, name, addr, update_time, ts, batch_ts, 'upsert' FROM b)
SELECT uid, name, addr, update_time, ts, commit_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY name, uid ORDER BY commit_ts DESC, ts DESC) AS rn FROM all_rows)
WHERE rn = 1 AND operation <> 'delete'
"""
KEYED_DELETE_SQL = """
SELECT * FROM (""" + SNAPSHOT_READ_SQL + """) s
WHERE NOT EXISTS (SELECT 1 FROM profile_updates u WHERE u.op = 'delete' AND u.name = s.name AND u.uid = s.uid)
"""
PREDICATE_DELETE_SQL = """
SELECT * FROM (""" + SNAPSHOT_READ_SQL + """)
WHERE (name = 'name' OR update_time < '2025-03-10 00:00:00') IS NOT TRUE
"""
_AT = "(" + _LATEST.format(where="WHERE commit_ts <= TIMESTAMPTZ '{day} 00:00:00+00'") + ")"
KEYED_TABLE_CHANGES_SQL = f"""
SELECT coalesce(o.name, n.name) AS name, coalesce(o.uid, n.uid) AS uid,
       CASE WHEN o.commit_id IS NULL THEN 'added' WHEN n.commit_id IS NULL THEN 'removed' ELSE 'altered' END AS change,
       o.addr AS old_addr, o.update_time AS old_update_time, o.ts AS old_ts,
       n.addr AS new_addr, n.update_time AS new_update_time, n.ts AS new_ts
FROM {_AT.format(day="2025-03-10")} o FULL JOIN {_AT.format(day="2025-03-25")} n ON o.name = n.name AND o.uid = n.uid
WHERE o.commit_id IS NULL OR n.commit_id IS NULL
   OR (o.addr, o.update_time, o.ts) IS DISTINCT FROM (n.addr, n.update_time, n.ts)
"""
HISTORY_EXPIRY_SQL = """
SELECT uid, name, addr, update_time, ts, commit_id, commit_ts, operation, app_id FROM profile_history
WHERE commit_ts > TIMESTAMPTZ '2025-03-15 00:00:00+00'
UNION ALL
SELECT uid, name, addr, update_time, ts, commit_id, commit_ts, operation, app_id FROM (
  SELECT *, row_number() OVER (PARTITION BY name, uid ORDER BY commit_ts DESC, ts DESC) AS rn
  FROM profile_history WHERE commit_ts <= TIMESTAMPTZ '2025-03-15 00:00:00+00')
WHERE rn = 1 AND operation <> 'delete'
"""
APPENDS_BETWEEN_SQL = """
SELECT batch_no, row_no, uid, name, addr, update_time, ts FROM profile_updates
WHERE batch_no IN (SELECT DISTINCT batch_no FROM profile_updates ORDER BY batch_no LIMIT 3)
"""
COMMIT_SUMMARY_SQL = """
SELECT commit_id, commit_ts, lag(commit_id) OVER (ORDER BY commit_ts, commit_id) AS parent_id, operation,
       true AS is_current_ancestor, MAP {'spark.app.id': app_id, 'records': records::VARCHAR} AS summary
FROM (SELECT commit_id, min(commit_ts) AS commit_ts, min(operation) AS operation, min(app_id) AS app_id,
             count(*) AS records FROM profile_history GROUP BY commit_id)
"""
COMMIT_AUDIT_SQL = """
SELECT (row_number() OVER (ORDER BY commit_ts, commit_id))::INT AS position, commit_ts AS made_current_at,
       operation, commit_id, true AS is_current_ancestor, app_id
FROM (SELECT commit_id, min(commit_ts) AS commit_ts, min(operation) AS operation, min(app_id) AS app_id
      FROM profile_history GROUP BY commit_id)
"""
FIRST_COMMITS_SQL = """
SELECT (row_number() OVER (ORDER BY t))::INT AS position, t AS commit_time FROM (
  SELECT DISTINCT strftime(commit_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M%S')
         || lpad(((epoch_us(commit_ts) // 1000) % 1000)::VARCHAR, 3, '0') AS t
  FROM profile_history ORDER BY t LIMIT 50)
"""
