"""JSON text helpers that keep number text exactly as written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON reader re-prints numbers it parses into a string field
# (1.10 becomes 1.1, long decimals get an exponent).  Change records carry
# amounts whose text must survive, so every bare number is wrapped in quotes
# before parsing.  The pattern walks the text from the end of the previous
# match (\G): it skips whole string literals and any run of characters that
# cannot start a number, then captures the next number.  Possessive
# quantifiers keep the match linear in the text length.
NUMBERS_AS_STRINGS = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\-0-9]++)*+)(-?[0-9][0-9.eE+\-]*+)'
NUMBERS_AS_STRINGS_REPLACEMENT = '$1"$2"'


def quote_numbers(json_text: Column) -> Column:
    """Wrap every bare JSON number in quotes so that parsing keeps its exact text."""
    return F.regexp_replace(json_text, NUMBERS_AS_STRINGS, NUMBERS_AS_STRINGS_REPLACEMENT)


def row_to_json(fields: Sequence[str]) -> Column:
    """The chosen columns of a row as one typed JSON object, in the given order.

    Numbers stay JSON numbers, strings JSON strings and nulls JSON null (never
    omitted).  No fields give an empty string.
    """
    if not fields:
        return F.lit("")
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
