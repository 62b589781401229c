"""Row-key expressions: salted keys, composite keys, typed keys and key ranges.

All of these are native column expressions, so they run inside whole-stage
code generation and need no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.values import value_text

KEY_SEPARATOR = "_"
# Hex digits of the MD5 that prefix a salted row key.
SALT_LENGTH = 8
KEY_SPACE = 2**32


def salted_row_key(key_text: Column) -> Column:
    """First 8 lower-case hex digits of MD5(key text as UTF-8), '_', then the key text.

    The salt spreads consecutive business keys over the whole key space so that
    writes do not pile up in one key range.
    """
    return F.concat(F.substring(F.md5(key_text), 1, SALT_LENGTH), F.lit(KEY_SEPARATOR), key_text)


def joined_key(parts: Sequence[Column]) -> Column:
    """Join key parts with '_' without escaping; null if any part is null.

    Parts are not escaped, so ("a_b", "c") and ("a", "b_c") give the same key;
    this is kept on purpose so that keys stay compatible with existing tables.
    """
    if not parts:
        raise ValueError("a key needs at least one part")
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(part)
    return F.concat(*pieces)


def image_key(image: Column, fields: Sequence[str]) -> Column:
    """Composite key text from a row image (map of field name to value text)."""
    return joined_key([F.try_element_at(image, F.lit(f)) for f in fields])


def json_key(json_text: Column, fields: Sequence[str]) -> Column:
    """Composite key text from top-level fields of a JSON object's text.

    Numbers are quoted before parsing, so a key part keeps the digits exactly
    as written (``1.10`` stays ``1.10``).  A missing or JSON-null field gives
    a null key.
    """
    from rowtide.functions.json_text import quote_numbers

    fields_map = F.from_json(quote_numbers(json_text), "map<string,string>")
    return image_key(fields_map, fields)


def null_key_standin() -> Column:
    """'NULL' followed by 40 random digits, different for every row.

    The digits come from the 128 random bits of a UUID, written as two zero
    padded unsigned decimals, so two rows practically never share a key.
    """
    hexdigits = F.regexp_replace(F.uuid(), "-", "")
    high = F.lpad(F.conv(F.substring(hexdigits, 1, 16), 16, 10), 20, "0")
    low = F.lpad(F.conv(F.substring(hexdigits, 17, 16), 16, 10), 20, "0")
    return F.concat(F.lit("NULL"), high, low)


def typed_key(df: DataFrame, id_columns: Sequence[str]) -> Column:
    """Key text from typed id columns joined in name-sorted order.

    Each part is the column's text (integers as digits, decimals in plain
    notation); a null part becomes a random 'NULL…' stand-in.
    """
    missing = [c for c in id_columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown id columns: {missing}")
    if not id_columns:
        raise ValueError("at least one id column is needed")
    types = dict(df.dtypes)
    parts = []
    for name in sorted(id_columns):
        text = value_text(F.col(name), types[name])
        parts.append(F.coalesce(text, null_key_standin()))
    return joined_key(parts)


def surrogate_row_key() -> Column:
    """A random version-4 UUID per row."""
    return F.uuid()


def bucket_step(n: int, start: int = 0, end: int = KEY_SPACE - 1) -> int:
    if n <= 0:
        raise ValueError("the number of key ranges must be positive")
    return (end - start + 1) // n


def hex_bucket(row_key: Column, n: int, start: int = 0, end: int = KEY_SPACE - 1) -> Column:
    """Index of the key range that holds the key's 8-hex-digit prefix.

    The range [start, end] is split into n equal steps; the last range also
    takes the remainder.  A null key or a prefix that is not hexadecimal goes
    to range 0.
    """
    step = bucket_step(n, start, end)
    prefix = F.substring(row_key, 1, SALT_LENGTH)
    valid = prefix.rlike("^[0-9a-fA-F]{8}$")
    value = F.conv(prefix, 16, 10).cast("long")
    index = F.floor((value - F.lit(start)) / F.lit(step)).cast("int")
    bounded = F.least(F.greatest(index, F.lit(0)), F.lit(n - 1))
    return F.when(row_key.isNotNull() & valid, bounded).otherwise(F.lit(0)).cast("int")


def hex_bound(value: Column) -> Column:
    """A key-space position as 8 lower-case hex digits."""
    return F.lpad(F.lower(F.conv(value.cast("string"), 10, 16)), SALT_LENGTH, "0")
