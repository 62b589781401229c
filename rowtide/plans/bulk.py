"""Bulk-load jobs: export files and warehouse tables into the wide-row cell layout.

The customer export (extract_lines) holds U+0001-separated lines whose fields
follow the upper-cased, name-sorted columns of a load configuration
(export_config).  The member table (member_dw) is loaded with its ``id`` as
the key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.json_text import row_to_json as row_json
from rowtide.functions.keys import hex_bucket as key_range, salted_row_key, surrogate_row_key as random_key
from rowtide.functions.keys import json_key, typed_key
from rowtide.functions.values import NULL_MARKER
from rowtide.operators import bulkload as bl
from rowtide.operators.cells import DEFAULT_FAMILY, fold_cells
from rowtide.plans import cdc
from rowtide.session import materialize, new_work_path, read_table
from rowtide.sources.catalog import catalog_scan as scan_table

CUSTOMER_CONFIG = "crm_customer"
CUSTOMER_ID = ["CUST_ID"]
REGIONS = 10
SPLITS_PER_REGION = 20
MEMBER_ID = ["id"]
MEMBER_BUCKETS = 10
# Null marker of table loads; file loads use the backslash-N marker.
TABLE_NULL_MARKER = "NULL"
MEMBER_JSON_FIELDS = ["id", "name", "age", "phone", "tel", "city"]
MEMBER_MESSAGE_FIELDS = [*MEMBER_JSON_FIELDS, "create_date"]
MEMBER_TOPIC = "crm.member"
# Fields that key a member message (top-level fields of its JSON).
MEMBER_MESSAGE_KEY = ["id", "create_date"]
MEMBER_VIEW = "member_dw"


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_lines")


def export_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_config")


def member_dw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member_dw")


def conform_to_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load schema of every configuration: upper-cased, name-sorted, nullable string columns."""
    return bl.conform_to_config(export_config(spark, tables_dir))


def parse_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines split into the crm_customer columns by position, with a reject reason for long lines."""
    columns = bl.config_columns(export_config(spark, tables_dir), CUSTOMER_CONFIG)
    return bl.parse_delimited(extract_lines(spark, tables_dir), columns, keep=["file_name", "line_no"])


def _load_columns(config: DataFrame, config_name: str, id_columns: Sequence[str],
                  declared_order: bool) -> tuple[list[str], list[str]]:
    """Columns and id columns of a load, checked before anything is written."""
    columns = bl.config_columns(config, config_name, declared_order)
    ids = [c.upper() for c in id_columns]
    unknown = [c for c in ids if c not in columns]
    if unknown or not ids:
        raise bl.ConfigError(f"unknown id columns {unknown or id_columns} for {config_name!r}")
    return columns, ids


def load_lines_evenly(
    lines: DataFrame,
    config: DataFrame,
    config_name: str,
    id_columns: Sequence[str],
    target: str,
    regions: int = REGIONS,
    files: int = REGIONS * SPLITS_PER_REGION,
    null_marker: str = NULL_MARKER,
    family: str = DEFAULT_FAMILY,
    separator: str = bl.DEFAULT_SEPARATOR,
    rejects: str | None = None,
    declared_order: bool = False,
) -> None:
    """Like :func:`load_lines`, with files of even size however the lines spread over row keys.

    The lines are parsed and keyed once and written, so that counting and loading see the same keys, also
    the random ones of lines without an id.  Files are then cut by counted cells, not by key range.
    """
    columns, ids = _load_columns(config, config_name, id_columns, declared_order)
    parsed = bl.parse_delimited(lines, columns, separator, keep=[c for c in lines.columns if c != "line"])
    key = F.when(F.col("reject_reason").isNull(), salted_row_key(typed_key(parsed, ids)))
    staged = materialize(parsed.select("*", key.alias("row_key"), F.monotonically_increasing_id().alias("line_id")), "parsed")
    staged.where(F.col("reject_reason").isNotNull()).drop("row_key", "line_id").write.mode("overwrite").parquet(rejects or f"{target}_rejects")
    good = staged.where(F.col("reject_reason").isNull()).select(*columns, "row_key", "line_id", key_range(F.col("row_key"), regions).alias("bucket"))
    bl.write_even_files(good, columns, family, null_marker, target, files)


def load_lines(
    lines: DataFrame,
    config: DataFrame,
    config_name: str,
    id_columns: Sequence[str],
    target: str,
    regions: int = REGIONS,
    splits: int = SPLITS_PER_REGION,
    null_marker: str = NULL_MARKER,
    family: str = DEFAULT_FAMILY,
    separator: str = bl.DEFAULT_SEPARATOR,
    rejects: str | None = None,
    declared_order: bool = False,
) -> None:
    """Replace ``target`` with the cells of delimited ``lines`` (a ``line`` column).

    The configuration and the id columns are checked before anything is
    written.  Fields bind to the configuration's columns sorted by name, or as
    declared with ``declared_order``.  Lines with too many fields go to ``rejects`` (default
    ``<target>_rejects``); all other lines, repeated ones included, are
    loaded.  The files are partitioned by region, and each region is cut into
    ``splits`` sorted, disjoint key ranges.
    """
    columns, ids = _load_columns(config, config_name, id_columns, declared_order)
    keep = [c for c in lines.columns if c != "line"]
    parsed = bl.parse_delimited(lines, columns, separator, keep=keep)
    rejected = parsed.where(F.col("reject_reason").isNotNull())
    rejected.write.mode("overwrite").parquet(rejects or f"{target}_rejects")
    good = parsed.where(F.col("reject_reason").isNull()).select(*columns)
    routed = bl.route_rows(good, salted_row_key(typed_key(good, ids)), regions, splits)
    cells = bl.unpivot_cells(routed, F.col("row_key"), columns, family, null_marker, extra=["bucket"])
    bl.write_sorted_ranges(cells, target, mode="overwrite")


def load_delimited_files(spark: SparkSession, path: str, config: DataFrame, config_name: str,
                         id_columns: Sequence[str], target: str, **options) -> None:
    """Job entry point: bulk-load the delimited files at ``path`` (any text format)."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    load_lines(lines, config, config_name, id_columns, target, **options)


def load_table(
    df: DataFrame,
    id_columns: Sequence[str] | None,
    target: str,
    buckets: int = MEMBER_BUCKETS,
    splits: int | None = None,
    null_marker: str = TABLE_NULL_MARKER,
    family: str = DEFAULT_FAMILY,
) -> None:
    """Append every cell of a table to ``target``, all columns in name order.

    The row key is the salted id text when id columns are given (so a rerun
    writes the same keys), else a random UUID.  Each bucket is cut into
    ``splits`` sorted, disjoint key ranges, one file each; by default as many
    as give the session's number of shuffle partitions.
    """
    if splits is None:
        splits = math.ceil(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / buckets)
    columns = sorted(df.columns)
    ordered = df.select(*columns)
    key = salted_row_key(typed_key(ordered, id_columns)) if id_columns else random_key()
    routed = bl.route_rows(ordered, key, buckets, splits)
    cells = bl.unpivot_cells(routed, F.col("row_key"), columns, family, null_marker, extra=["bucket"])
    bl.write_sorted_ranges(cells, target, mode="append")


def load_catalog_table(spark: SparkSession, table: str, id_columns: Sequence[str] | None, target: str,
                       buckets: int = MEMBER_BUCKETS, **options) -> None:
    """Job entry point: append every cell of catalog table ``table`` to ``target``."""
    load_table(scan_table(spark, table), id_columns, target, buckets, **options)


def bulk_load_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every export line under id CUST_ID into a new target and read the cells back."""
    target = new_work_path(spark, "bulk-file")
    load_lines(extract_lines(spark, tables_dir), export_config(spark, tables_dir), CUSTOMER_CONFIG,
               CUSTOMER_ID, target)
    return bl.read_cells(target, spark)


def skewed_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every export line into sorted files of even size and read the cells back with their file's number."""
    target = new_work_path(spark, "even-files")
    load_lines_evenly(extract_lines(spark, tables_dir), export_config(spark, tables_dir), CUSTOMER_CONFIG, CUSTOMER_ID, target)
    return spark.read.parquet(target).select(*bl.CELL_COLUMNS, "file_no")


def bulk_load_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the file load twice on one target: the target holds one load's cells."""
    target = new_work_path(spark, "bulk-rerun")
    for _ in range(2):
        load_lines(extract_lines(spark, tables_dir), export_config(spark, tables_dir), CUSTOMER_CONFIG,
                   CUSTOMER_ID, target)
    return bl.read_cells(target, spark)


def export_delimited_files(df: DataFrame, path: str, rejects: str, null_marker: str = NULL_MARKER) -> None:
    """Write a table as delimited text files; rows that the format cannot hold go to ``rejects`` as they are."""
    lines = bl.delimited_lines(df, df.columns, null_marker)
    lines.where(F.col("line").isNotNull()).select("line").write.mode("overwrite").text(path)
    lines.where(F.col("line").isNull()).drop("line").write.mode("overwrite").parquet(rejects)


def file_handover_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand member_dw over as delimited files and load them, fields bound in declared order."""
    members = member_dw(spark, tables_dir)
    root = new_work_path(spark, "handover")
    export_delimited_files(members, f"{root}/files", f"{root}/unwritable")
    config = spark.createDataFrame([(MEMBER_VIEW, c, i) for i, c in enumerate(members.columns)],
                                   "config_name string, column_name string, ordinal int")
    load_delimited_files(spark, f"{root}/files", config, MEMBER_VIEW, MEMBER_ID, f"{root}/cells", declared_order=True)
    return bl.read_cells(f"{root}/cells", spark)


def bulk_load_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cells of catalog table member_dw, keyed by salted id, to a new target; read them back."""
    member_dw(spark, tables_dir).createOrReplaceTempView(MEMBER_VIEW)
    target = new_work_path(spark, "bulk-table")
    load_catalog_table(spark, MEMBER_VIEW, MEMBER_ID, target, MEMBER_BUCKETS)
    return bl.read_cells(target, spark)


def bucket_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded cell's bucket and 1-based position inside it in (row_key, qualifier) order.

    The cells are written first, one sorted file per bucket, so a cell's place in its file is its rank.
    """
    target = new_work_path(spark, "sorted-buckets")
    load_table(member_dw(spark, tables_dir), MEMBER_ID, target, MEMBER_BUCKETS, splits=1)
    return spark.read.parquet(target).select(
        "row_key", "qualifier", "bucket", (F.col("_metadata.row_index") + 1).alias("position"))


def unpivot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cell per member_dw column under the id as row key, nulls as the null marker."""
    df = member_dw(spark, tables_dir)
    columns = [c for c in df.columns if c != "id"]
    return bl.unpivot_cells(df, F.col("id").cast("string"), columns, DEFAULT_FAMILY, NULL_MARKER)


def sorted_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """member_dw with its columns in name order."""
    df = member_dw(spark, tables_dir)
    return df.select(*sorted(df.columns))


def typed_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys of member_dw from id and phone, joined in name order, with stand-ins for null parts."""
    df = member_dw(spark, tables_dir)
    key = typed_key(df, ["phone", "id"])
    return df.select("id", key.alias("key_text")).select(
        "id", "key_text", salted_row_key(F.col("key_text")).alias("row_key")
    )


def surrogate_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random UUID row key for every member_dw row."""
    return member_dw(spark, tables_dir).select("id", random_key().alias("row_key"))


def hex_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member row key and the key range (of ten) that holds it."""
    df = member_dw(spark, tables_dir)
    key = salted_row_key(typed_key(df, MEMBER_ID))
    return df.select("id", key.alias("row_key")).select(
        "id", "row_key", key_range(F.col("row_key"), MEMBER_BUCKETS).alias("bucket")
    )


def region_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten even key ranges with the number of member row keys in each."""
    df = member_dw(spark, tables_dir)
    keys = df.select(salted_row_key(typed_key(df, MEMBER_ID)).alias("row_key"))
    return bl.region_histogram(keys, MEMBER_BUCKETS)


def row_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen member columns of each row as one typed JSON object, nulls kept."""
    return member_dw(spark, tables_dir).select("id", row_json(MEMBER_JSON_FIELDS).alias("json"))


def keyed_record_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """member_dw rows as keyed JSON messages (topic, key, value) for a message topic."""
    df = member_dw(spark, tables_dir)
    key = F.concat_ws("_", F.col("id").cast("string"), F.col("create_date"))
    key = F.when(F.col("id").isNull() & F.col("create_date").isNull(), F.lit(None)).otherwise(key)
    return df.select(
        F.lit(MEMBER_TOPIC).alias("topic"),
        F.encode(key, "UTF-8").alias("key"),
        F.encode(row_json(MEMBER_MESSAGE_FIELDS), "UTF-8").alias("value"),
    )


def initial_load_then_replicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells after a bulk load of the export followed by the change log.

    Every loaded cell is older than every logged write: it gets an empty seq,
    which sorts before any log position.  Lines without a CUST_ID are left
    out, since their random keys cannot meet a logged key.
    """
    columns = bl.config_columns(export_config(spark, tables_dir), CUSTOMER_CONFIG)
    parsed = bl.parse_delimited(extract_lines(spark, tables_dir), columns)
    good = parsed.where(F.col("reject_reason").isNull() & F.col("CUST_ID").isNotNull())
    loaded = bl.unpivot_cells(good, salted_row_key(F.col("CUST_ID")), columns, DEFAULT_FAMILY, NULL_MARKER)
    load_cells = loaded.select(*loaded.columns, F.lit("").alias("seq"), F.lit("load").alias("source"))
    log_cells = cdc.customer_cells(spark, tables_dir, distinct=False).select(
        "row_key", "family", "qualifier", "value", "seq", F.lit("log").alias("source")
    )
    folded = fold_cells(load_cells.unionByName(log_cells), extra=["source"])
    return folded.select("row_key", "family", "qualifier", "value", "source")


# Expected-result SQL (DuckDB) for the key, range and cell jobs over member_dw.
_UTC_TEXT = """(strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') ||
  CASE WHEN epoch_us(updated_at) % 1000000 = 0 THEN ''
       ELSE '.' || rtrim(lpad((epoch_us(updated_at) % 1000000)::VARCHAR, 6, '0'), '0') END)"""
_BUCKET = "least(floor(('0x' || substr({k}, 1, 8))::BIGINT / 429496729), 9)::INT"
SORTED_COLUMNS_SQL = "SELECT age, city, create_date, id, name, phone, remark, tel, updated_at FROM member_dw"
HEX_BUCKET_SQL = """
SELECT id, k AS row_key, """ + _BUCKET.format(k="k") + """ AS bucket
FROM (SELECT id, substr(md5(id::VARCHAR), 1, 8) || '_' || id::VARCHAR AS k FROM member_dw)
"""
REGION_HISTOGRAM_SQL = """
WITH b AS (SELECT """ + _BUCKET.format(k="md5(id::VARCHAR)") + """ AS bucket FROM member_dw),
r AS (SELECT range::INT AS bucket FROM range(10))
SELECT r.bucket, lpad(lower(printf('%x', r.bucket::BIGINT * 429496729)), 8, '0') AS lower,
       CASE WHEN r.bucket = 9 THEN 'ffffffff'
            ELSE lpad(lower(printf('%x', (r.bucket::BIGINT + 1) * 429496729 - 1)), 8, '0') END AS upper,
       count(b.bucket) AS rows
FROM r LEFT JOIN b USING (bucket) GROUP BY ALL
"""
_MEMBER_CELLS = """
SELECT k AS row_key, 'info' AS family, q AS qualifier, coalesce(v, '{null}') AS value{extra} FROM (
  SELECT {key} AS k,
    unnest([{names}]) AS q,
    unnest([age::VARCHAR, city, create_date, id::VARCHAR, name, phone::VARCHAR, remark, tel, """ + _UTC_TEXT + """]) AS v
  FROM member_dw)
"""
_ALL_NAMES = "'age', 'city', 'create_date', 'id', 'name', 'phone', 'remark', 'tel', 'updated_at'"
BULK_LOAD_TABLE_SQL = _MEMBER_CELLS.format(
    null="NULL", names=_ALL_NAMES, key="substr(md5(id::VARCHAR), 1, 8) || '_' || id::VARCHAR",
    extra=", " + _BUCKET.format(k="k") + " AS bucket")
UNPIVOT_CELLS_SQL = ("SELECT * FROM (" + _MEMBER_CELLS.format(
    null="\\N", names=_ALL_NAMES, key="id::VARCHAR", extra="") + ") WHERE qualifier <> 'id'")
BUCKET_SORT_SQL = """
SELECT row_key, qualifier, bucket, row_number() OVER (PARTITION BY bucket ORDER BY row_key, qualifier) AS position
FROM (""" + BULK_LOAD_TABLE_SQL + ")"
CONFORM_TO_CONFIG_SQL = """
WITH n AS (SELECT DISTINCT config_name, upper(column_name) AS column_name FROM export_config),
bad AS (SELECT config_name FROM export_config GROUP BY config_name, upper(column_name)
        HAVING count(DISTINCT ordinal) > 1)
SELECT config_name, (row_number() OVER (PARTITION BY config_name ORDER BY column_name))::INT AS position,
       column_name, 'string' AS data_type, true AS nullable
FROM n WHERE config_name NOT IN (SELECT config_name FROM bad)
"""
_FIELDS = ["ADDRESS", "BALANCE", "BIRTH_DATE", "CITY", "CUST_ID", "CUST_NAME", "EMAIL", "GENDER", "MOBILE",
           "REMARK", "UPDATED_AT", "VIP_LEVEL"]
PARSE_DELIMITED_SQL = "SELECT file_name, line_no, " + ", ".join(
    f"CASE WHEN n <= 12 THEN p[{i + 1}] END AS {c}" for i, c in enumerate(_FIELDS)
) + """, CASE WHEN n > 12 THEN 'too_many_fields' END AS reject_reason
FROM (SELECT *, string_split(line, chr(1)) AS p, len(string_split(line, chr(1))) AS n FROM extract_lines)
"""


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """member_dw read through the session catalog by name, with its columns in name order.

    This is the source step of a table bulk load: the table is named, not
    located, and the column list is pushed into the scan.
    """
    member_dw(spark, tables_dir).createOrReplaceTempView(MEMBER_VIEW)
    columns = sorted(spark.table(MEMBER_VIEW).columns)
    return scan_table(spark, MEMBER_VIEW, columns)


def json_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, key_text): each member row encoded whole as JSON, then keyed from that text.

    The key is read back from the JSON's top-level id and create_date, the
    way a message producer keys a record it only has as text.
    """
    df = member_dw(spark, tables_dir)
    encoded = df.select("id", row_json(df.columns).alias("json"))
    return encoded.select("id", json_key(F.col("json"), MEMBER_MESSAGE_KEY).alias("key_text"))


CATALOG_SCAN_SQL = "SELECT age, city, create_date, id, name, phone, remark, tel, updated_at FROM member_dw"

JSON_RECORD_KEYS_SQL = """
SELECT id, CAST(id AS VARCHAR) || '_' || create_date AS key_text FROM member_dw
"""
