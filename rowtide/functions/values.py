"""Value expressions: the null marker, typed values as text, and day strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The null marker written into wide-row cells and document fields: backslash, N.
NULL_MARKER = "\\N"

# Whitespace as Java's Character.isWhitespace defines it: space, tab, line feed,
# vertical tab, form feed, carriage return, U+001C..U+001F and the Unicode space,
# line and paragraph separators except the no-break spaces.
_BLANK = r"\A\p{javaWhitespace}*\z"

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def is_blank(value: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return value.isNull() | value.rlike(_BLANK)


def blank_to_sentinel(value: Column, marker: str = NULL_MARKER) -> Column:
    """Null, empty or whitespace-only text becomes the marker; other text is kept exactly."""
    return F.when(is_blank(value), F.lit(marker)).otherwise(value)


def utc_timestamp_text(ts: Column) -> Column:
    """A timestamp as UTC text 'yyyy-MM-dd HH:mm:ss[.f]' with trailing fraction zeros removed.

    The session time zone does not change the result.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=seconds)).cast("string")


def value_text(col: Column, data_type: str) -> Column:
    """Text of a typed value: integers as digits, decimals in plain notation,
    timestamps as UTC text, strings unchanged; null stays null."""
    t = data_type.lower()
    if t == "string":
        return col
    if t.startswith("decimal"):
        return col.try_cast("string")
    if t == "timestamp":
        return utc_timestamp_text(col)
    return col.cast("string")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_string(ts: Column) -> Column:
    """UTC calendar day of a timestamp as 'yyyy-MM-dd'; null stays null."""
    return utc_day(ts).cast("string")


def random_day(seed_columns: list[Column], start_ms: int, days: int, salt: str = "backfill") -> Column:
    """A pseudo-random UTC day in [start_ms, start_ms + days) as 'yyyy-MM-dd'.

    The instant is drawn from a hash of the salt and the row's own columns, so
    a rerun over the same rows gives the same days and the draw spreads evenly
    over the window.
    """
    span = days * MILLIS_PER_DAY
    offset = F.pmod(F.xxhash64(F.lit(salt), *seed_columns), F.lit(span))
    instant_ms = F.lit(start_ms) + offset
    return F.date_from_unix_date(F.floor(instant_ms / F.lit(MILLIS_PER_DAY)).cast("int")).cast("string")
