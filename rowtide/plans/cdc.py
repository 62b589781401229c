"""Change-capture jobs over a stored change log, as batch queries.

Each function takes a SparkSession and the folder that holds the tables, and
returns a DataFrame; nothing is collected.  The change log's two topics carry
the CRM customer table (key CUST_ID) and the policy table (key POLICY_NO,
ITEM_NO).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.keys import salted_row_key
from rowtide.functions.values import blank_to_sentinel
from rowtide.operators.cells import cell_mutations, fold_cells, state_at_position, wide_row_view
from rowtide.operators.documents import (
    document_actions,
    document_orphans,
    document_state,
)
from rowtide.operators.envelope import (
    DECODED_COLUMNS,
    accepted_changes,
    change_rejects,
    decode_changes,
    distinct_records,
)
from rowtide.operators.lag import replication_lag as lag_report
from rowtide.operators.periods import attribute_periods
from rowtide.session import materialize, spread, table_path
from rowtide.sources.changes import RECORD_ID, from_timestamp, read_records, start_offsets

CUSTOMER_TOPIC = "ogg.crm.customer"
POLICY_TOPIC = "ogg.crm.policy"
KEY_FIELDS = {CUSTOMER_TOPIC: ["CUST_ID"], POLICY_TOPIC: ["POLICY_NO", "ITEM_NO"]}
CUSTOMER_INDEX = "crm_customer"
TRACKED_ATTRIBUTES = ["CITY", "VIP_LEVEL"]
CUSTOMER_DOC_FIELDS = ["CUST_NAME", "MOBILE", "CITY", "VIP_LEVEL", "BALANCE"]
# 2025-03-15T00:00:00Z, the start point of the timestamp-started replication.
REPLICATION_START_MS = 1741996800000
# A log position at the same instant: positions are 20 digits, the commit
# time in epoch microseconds followed by two more digits, compared as text.
RECOVERY_POSITION = "00174199680000000000"


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored change records, spread by record id.

    Decoding is the CPU-heavy step (text repair, number quoting, JSON), so it
    should run in parallel; removing replays on the record id then reuses the
    same partitioning.
    """
    return spread(read_records(spark, table_path(tables_dir, "change_log")), *RECORD_ID)


def undisturbed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored change records as they are scanned, for folds that replays do not change.

    Decoding and the first half of the fold then run in the scan's own tasks, and only folded rows are shuffled.
    """
    return read_records(spark, table_path(tables_dir, "change_log"))


def decoded_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_changes(distinct_records(change_log(spark, tables_dir)), KEY_FIELDS)


def decode_change_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record decoded, with its reject reason (null when applicable)."""
    return decoded_distinct(spark, tables_dir).select(*DECODED_COLUMNS)


def rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of records that cannot be applied, written as a table and read back."""
    return materialize(change_rejects(change_log(spark, tables_dir), KEY_FIELDS), "quarantine")


def customer_cells(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    log = distinct_records(change_log(spark, tables_dir)) if distinct else undisturbed_log(spark, tables_dir)
    raw = log.where(F.col("topic") == F.lit(CUSTOMER_TOPIC))
    changes = accepted_changes(decode_changes(raw, KEY_FIELDS))
    return cell_mutations(changes)


def cell_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell writes of every distinct accepted customer change."""
    return customer_cells(spark, tables_dir)


def topic_state(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Current cells of a topic's wide-row table.

    Replays need no removal here: the fold keeps one value per cell and a
    replay carries the same value and seq, so the only shuffle is the fold's.
    """
    raw = undisturbed_log(spark, tables_dir).where(F.col("topic") == F.lit(topic))
    return fold_cells(cell_mutations(accepted_changes(decode_changes(raw, KEY_FIELDS))))


def wide_row_state_at_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer wide-row table as of a log position, for point-in-time checks and recovery."""
    raw = undisturbed_log(spark, tables_dir).where(F.col("topic") == F.lit(CUSTOMER_TOPIC))
    return state_at_position(accepted_changes(decode_changes(raw, KEY_FIELDS)), RECOVERY_POSITION)


def wide_row_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer wide-row table: latest value of every cell."""
    return topic_state(spark, tables_dir, CUSTOMER_TOPIC)


def policy_wide_row_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current policy wide-row table (composite key POLICY_NO, ITEM_NO)."""
    return topic_state(spark, tables_dir, POLICY_TOPIC)


def live_wide_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row view of the customer table with its flag and liveness."""
    return wide_row_view(wide_row_state(spark, tables_dir))


def customer_attribute_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History dimension of the customers: the periods in which city, VIP level and deletion state stayed the same."""
    return attribute_periods(customer_cells(spark, tables_dir, distinct=False), TRACKED_ATTRIBUTES)


def composite_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salted row key of every policy key, with the number of distinct changes to it."""
    raw = distinct_records(change_log(spark, tables_dir).where(F.col("topic") == F.lit(POLICY_TOPIC)))
    changes = accepted_changes(decode_changes(raw, KEY_FIELDS))
    return changes.groupBy("key_text").agg(F.count(F.lit(1)).alias("changes")).select(
        "key_text", salted_row_key(F.col("key_text")).alias("row_key"), "changes"
    )


def blank_to_sentinel_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct image value with the text it is stored as."""
    changes = accepted_changes(decode_changes(undisturbed_log(spark, tables_dir), KEY_FIELDS))
    values = changes.select(F.explode(F.map_values("image")).alias("value")).distinct()
    return values.select("value", blank_to_sentinel(F.col("value")).alias("stored"))


def customer_actions(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    log = distinct_records(change_log(spark, tables_dir)) if distinct else undisturbed_log(spark, tables_dir)
    raw = log.where(F.col("topic") == F.lit(CUSTOMER_TOPIC))
    changes = accepted_changes(decode_changes(raw, KEY_FIELDS))
    return document_actions(changes, CUSTOMER_INDEX, CUSTOMER_DOC_FIELDS)


def actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index actions of every distinct accepted customer change."""
    return customer_actions(spark, tables_dir)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents the index holds after all actions (replays need no removal)."""
    return document_state(customer_actions(spark, tables_dir, distinct=False), CUSTOMER_DOC_FIELDS)


def orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update actions that reached no document."""
    return document_orphans(customer_actions(spark, tables_dir, distinct=False))


def start_from_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records from each partition's first offset stamped at or after the start."""
    raw = change_log(spark, tables_dir).where(F.col("topic") == F.lit(CUSTOMER_TOPIC))
    return from_timestamp(raw, start_offsets(raw, REPLICATION_START_MS))


def replication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of record stamps behind source commit times, per topic partition and hour.

    Over every distinct accepted change of both topics.
    """
    decoded = decode_changes(distinct_records(change_log(spark, tables_dir)), KEY_FIELDS, keep_commit_time=True)
    return lag_report(accepted_changes(decoded))
