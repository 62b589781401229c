"""Warehouse jobs over the member table (member_dw) and its merge delta (member_delta).

member_dw is keyed by ``id`` and partitioned by ``create_date`` (yyyy-MM-dd
text); member_delta carries new and changed rows with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.values import day_string as day_text
from rowtide.functions.values import random_day
from rowtide.operators.merge import (
    descending,
    distinct_partitions as distinct_partition_values,
    except_distinct as rows_not_in,
    first_per_key as first_row_per_key,
    replace_by_key as replace_rows_by_key,
    touched_partitions,
)
from rowtide.session import new_work_path, read_table, scratch_database
from rowtide.sinks import tables

KEY = "id"
PARTITION = "create_date"
MEMBER_COLUMNS = ["id", "name", "age", "phone", "tel", "city", "remark", "updated_at", "create_date"]
# Start of the backfill window (2014-12-28T06:26:20.187Z) and its length in days.
BACKFILL_START_MS = 1419747980187
BACKFILL_DAYS = 2000


def member_dw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member_dw").select(*MEMBER_COLUMNS)


def member_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member_delta").select(*MEMBER_COLUMNS)


def replace_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """member_dw rows the delta does not replace, plus every delta row."""
    return replace_rows_by_key(member_dw(spark, tables_dir), member_delta(spark, tables_dir), [KEY])


def delta_order(df: DataFrame) -> list:
    """name ascending (nulls first), updated_at descending, then the other columns ascending."""
    types = dict(df.dtypes)
    return [
        F.col("name"),
        descending(F.col("updated_at"), types["updated_at"]),
        *[F.col(c) for c in ("age", "phone", "tel", "city", "remark", "create_date")],
    ]


def first_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One delta row per id: the first by name, then latest update."""
    delta = member_delta(spark, tables_dir)
    return first_row_per_key(delta, [KEY], delta_order(delta))


def touched_partition_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """member_dw rows in the partitions the delta mentions."""
    return touched_partitions(member_dw(spark, tables_dir), member_delta(spark, tables_dir), PARTITION)


def distinct_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct partition values of the delta."""
    return distinct_partition_values(member_delta(spark, tables_dir), [PARTITION])


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """member_dw and delta rows that share an id."""
    base = member_dw(spark, tables_dir).select(
        KEY, F.col("name").alias("dw_name"), F.col("create_date").alias("dw_create_date")
    )
    delta = member_delta(spark, tables_dir).select(
        KEY,
        F.col("name").alias("delta_name"),
        F.col("create_date").alias("delta_create_date"),
        F.col("updated_at").alias("delta_updated_at"),
    )
    return base.join(delta, KEY, "inner")


def left_join(spark: SparkSession, tables_dir: str, day: str = "2024-11-11") -> DataFrame:
    """One base partition left-joined to the delta; the filter applies before the join."""
    base = member_dw(spark, tables_dir).where(F.col(PARTITION) == F.lit(day)).select(KEY, "name", PARTITION)
    delta = member_delta(spark, tables_dir).select(
        KEY,
        F.col("updated_at").alias("delta_updated_at"),
        F.col("create_date").alias("delta_create_date"),
    )
    return base.join(delta, KEY, "left")


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """member_dw and delta rows stacked by position, duplicates kept."""
    cols = [KEY, "name", PARTITION]
    return member_dw(spark, tables_dir).select(*cols).union(member_delta(spark, tables_dir).select(*cols))


def except_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (id, city) rows of member_dw that the delta does not have."""
    cols = [KEY, "city"]
    return rows_not_in(member_dw(spark, tables_dir).select(*cols), member_delta(spark, tables_dir).select(*cols))


def predicate_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """member_dw rows matching equality, range, string range and membership predicates."""
    cond = (
        ((F.col("age") < 30) & F.col("city").isin("上海", "北京", "Nanjing"))
        | (F.col(PARTITION) > F.lit("2025-01-31"))
        | (F.col("name") == F.lit("Name"))
    )
    return member_dw(spark, tables_dir).where(cond)


def day_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC day of each member's last update as text."""
    return member_dw(spark, tables_dir).select(KEY, day_text(F.col("updated_at")).alias("day"))


def random_day_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable random backfill day for every member row."""
    df = member_dw(spark, tables_dir)
    day = random_day([F.col(KEY)], BACKFILL_START_MS, BACKFILL_DAYS)
    return df.select(KEY, day.alias("backfill_day"))


def partitioned_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create member_hist from member_dw on first use, then append member_delta."""
    table = f"{scratch_database(spark, 'append')}.member_hist"
    if not tables.table_exists(spark, table):
        tables.partitioned_append(member_dw(spark, tables_dir), table, [PARTITION])
    tables.partitioned_append(member_delta(spark, tables_dir), table, [PARTITION])
    return spark.table(table).select(*MEMBER_COLUMNS)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write member_dw as one header-less CSV file and read it back."""
    df = member_dw(spark, tables_dir)
    path = new_work_path(spark, "csv-export")
    tables.csv_export(df, path)
    return tables.read_csv_export(spark, path, df.schema)


def orc_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a folder with member_dw as ORC partitioned by create_date; read it back."""
    df = member_dw(spark, tables_dir)
    path = new_work_path(spark, "orc")
    tables.orc_partitioned_write(df, path, [PARTITION])
    back = spark.read.schema(df.schema).option("basePath", path).orc(path)
    return back.select(*MEMBER_COLUMNS)


# Expected-result SQL (DuckDB, tables registered as views under their names) stating
# what each job returns; the tests compare the jobs with it.
REPLACE_BY_KEY_SQL = """
SELECT * FROM member_dw
WHERE id IS NULL OR id NOT IN (SELECT id FROM member_delta WHERE id IS NOT NULL)
UNION ALL SELECT * FROM member_delta
"""
FIRST_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, updated_at DESC,
    age ASC NULLS FIRST, phone ASC NULLS FIRST, tel ASC NULLS FIRST, city ASC NULLS FIRST,
    remark ASC NULLS FIRST, create_date ASC NULLS FIRST) AS rn
  FROM member_delta)
WHERE rn = 1
"""
TOUCHED_PARTITION_SCAN_SQL = """
SELECT * FROM member_dw WHERE create_date IN (SELECT create_date FROM member_delta)
"""
DISTINCT_PARTITIONS_SQL = "SELECT DISTINCT create_date FROM member_delta"
INNER_JOIN_SQL = """
SELECT b.id, b.name AS dw_name, b.create_date AS dw_create_date, d.name AS delta_name,
       d.create_date AS delta_create_date, d.updated_at AS delta_updated_at
FROM member_dw b JOIN member_delta d ON b.id = d.id
"""
LEFT_JOIN_SQL = """
SELECT b.id, b.name, b.create_date, d.updated_at AS delta_updated_at, d.create_date AS delta_create_date
FROM (SELECT * FROM member_dw WHERE create_date = '2024-11-11') b LEFT JOIN member_delta d ON b.id = d.id
"""
UNION_ALL_SQL = """
SELECT id, name, create_date FROM member_dw UNION ALL SELECT id, name, create_date FROM member_delta
"""
EXCEPT_DISTINCT_SQL = "SELECT id, city FROM member_dw EXCEPT SELECT id, city FROM member_delta"
PREDICATE_FILTER_SQL = """
SELECT * FROM member_dw
WHERE (age < 30 AND city IN ('上海', '北京', 'Nanjing')) OR create_date > '2025-01-31' OR name = 'Name'
"""
DAY_STRING_SQL = """
SELECT id, strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS day FROM member_dw
"""
MEMBERS_PLUS_DELTA_SQL = "SELECT * FROM member_dw UNION ALL SELECT * FROM member_delta"
MEMBERS_SQL = "SELECT * FROM member_dw"
