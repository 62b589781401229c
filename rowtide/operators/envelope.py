"""Decoding raw change records into applicable changes, and setting aside rejects.

A record's value is a UTF-8 JSON envelope:
``{"table", "op_type", "op_ts", "current_ts", "pos", "before"?, "after"?}``.
The row image is ``before`` for deletes and ``after`` otherwise.  Images stay
maps of field name to value text, because a struct cannot tell an absent
field (leave the cell alone) from a null one (store the null marker).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json_text import quote_numbers
from rowtide.functions.keys import image_key
from rowtide.sources.changes import RECORD_ID

ENVELOPE_SCHEMA = (
    "op_type string, pos string, op_ts string, before map<string,string>, after map<string,string>, "
    "_corrupt_record string"
)
OPERATIONS = ("I", "U", "D")

TOMBSTONE = "tombstone"
MALFORMED = "malformed"
UNKNOWN_OP = "unknown_op"
MISSING_KEY = "missing_key"

DECODED_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "timestamp",
    "op",
    "pos",
    "image",
    "key_text",
    "reject_reason",
]
REJECT_COLUMNS = ["topic", "partition", "offset", "timestamp", "value", "reject_reason"]


class RejectedChangeError(RuntimeError):
    """Raised in strict mode when a change record cannot be applied."""


def _has_repeated_names(image: Column) -> Column:
    return F.coalesce(F.size(image) != F.size(F.array_distinct(F.map_keys(image))), F.lit(False))


def _key_text(image: Column, key_fields: Mapping[str, Sequence[str]]) -> Column:
    expr = None
    for topic, fields in key_fields.items():
        part = image_key(image, fields)
        expr = (F.when(F.col("topic") == F.lit(topic), part) if expr is None
                else expr.when(F.col("topic") == F.lit(topic), part))
    return expr if expr is not None else F.lit(None).cast("string")


def decode_changes(
    raw: DataFrame, key_fields: Mapping[str, Sequence[str]], keep_value: bool = False,
    keep_commit_time: bool = False, keep_old_key: bool = False,
) -> DataFrame:
    """Decode raw records into (op, pos, image, key_text) and a reject reason.

    The value is read as UTF-8 with invalid byte sequences replaced by U+FFFD,
    then parsed as one JSON object with every number kept as written.  The
    first applicable reason is recorded: 'tombstone' (no value), 'malformed'
    (not exactly one valid JSON object, or an image with a repeated field name),
    'unknown_op' (op_type absent or not I/U/D), 'missing_key' (the image lacks
    a key field of its topic, or holds null there).  Rejected rows keep only
    their transport fields.  One output row per input row: replays are not
    removed here (see :func:`distinct_records`).  ``keep_value`` carries the
    original bytes along for the quarantine; ``keep_commit_time`` adds the
    envelope's source commit time ``op_ts`` as text; ``keep_old_key`` adds
    ``old_key_text``, the key text of the image before the change.
    """
    text = F.make_valid_utf8(F.col("value").cast("string"))
    env = F.from_json(quote_numbers(text), ENVELOPE_SCHEMA,
                      {"columnNameOfCorruptRecord": "_corrupt_record"})
    # The lenient parse above stops after the first object; a list of the text and one more element is only
    # read with exactly two elements if the text is one strict JSON value.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", strict)) == 2
    carried = ["value"] if keep_value else []
    # The parse sits in a one-element generator so that it runs once per
    # record: filters on the reject reason are not inlined below it.
    parsed = raw.select(
        "topic", "partition", "offset", "timestamp", *carried,
        F.col("value").isNull().alias("_tombstone"),
        F.coalesce(alone, F.lit(False)).alias("_alone"),
        F.explode(F.array(env)).alias("_env"),
    )
    op = F.col("_env.op_type")
    image = F.when(op == F.lit("D"), F.col("_env.before")).otherwise(F.col("_env.after"))
    malformed = (
        ~F.col("_alone")
        | F.col("_env").isNull()
        | F.col("_env._corrupt_record").isNotNull()
        | _has_repeated_names(F.col("_env.before"))
        | _has_repeated_names(F.col("_env.after"))
    )
    key_text = _key_text(image, key_fields)
    reason = (
        F.when(F.col("_tombstone"), F.lit(TOMBSTONE))
        .when(malformed, F.lit(MALFORMED))
        .when(op.isNull() | ~op.isin(*OPERATIONS), F.lit(UNKNOWN_OP))
        .when(key_text.isNull(), F.lit(MISSING_KEY))
    )
    decoded = ["op", "pos", "image", "key_text", *(["op_ts"] if keep_commit_time else []),
               *(["old_key_text"] if keep_old_key else [])]
    staged = parsed.select(
        "topic", "partition", "offset", "timestamp", *carried,
        op.alias("op"), F.col("_env.pos").alias("pos"), image.alias("image"),
        key_text.alias("key_text"), F.col("_env.op_ts").alias("op_ts"),
        _key_text(F.col("_env.before"), key_fields).alias("old_key_text"), reason.alias("reject_reason"),
    )
    ok = F.col("reject_reason").isNull()
    return staged.select(
        "topic", "partition", "offset", "timestamp", *carried,
        *[F.when(ok, F.col(c)).alias(c) for c in decoded],
        "reject_reason",
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    A replay repeats a record with identical content, so any copy will do.
    Aggregating folds replays map-side before the shuffle.
    """
    return raw.dropDuplicates(RECORD_ID)


def accepted_changes(decoded: DataFrame, topic: str | None = None) -> DataFrame:
    """Decoded changes that can be applied, optionally of one topic."""
    out = decoded.where(F.col("reject_reason").isNull())
    if topic is not None:
        out = out.where(F.col("topic") == F.lit(topic))
    return out


def change_rejects(raw: DataFrame, key_fields: Mapping[str, Sequence[str]]) -> DataFrame:
    """Records that cannot be applied, with their original bytes and reason.

    This is the quarantine: it lets every other record through.  Replays
    count once.
    """
    decoded = decode_changes(distinct_records(raw), key_fields, keep_value=True)
    return decoded.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


def fail_on_reject(decoded: DataFrame) -> None:
    """Strict mode: raise on the first rejected record of a decoded batch."""
    first = decoded.where(F.col("reject_reason").isNotNull()).select(
        *RECORD_ID, "reject_reason"
    ).head(1)
    if first:
        r = first[0]
        raise RejectedChangeError(
            f"change {r['topic']}/{r['partition']}/{r['offset']} rejected: {r['reject_reason']}"
        )
