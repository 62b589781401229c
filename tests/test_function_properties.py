"""Properties of key and value expressions against plain Python definitions."""

import decimal
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.functions.keys import KEY_SPACE, hex_bucket
from rowtide.functions.values import blank_to_sentinel, value_text

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
NO_BREAK = {"\u00a0", "\u2007", "\u202f"}


def java_whitespace(ch):
    if ch in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f":
        return True
    return unicodedata.category(ch) in ("Zs", "Zl", "Zp") and ch not in NO_BREAK


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=KEY_SPACE - 1), min_size=30, max_size=30),
       st.integers(min_value=1, max_value=64),
       st.tuples(st.integers(min_value=0, max_value=2**31), st.integers(min_value=2**31, max_value=KEY_SPACE - 1)))
def test_hex_bucket_is_the_range_index(spark, prefixes, n, bounds):
    start, end = bounds
    step = (end - start + 1) // n
    rows = [(f"{p:08x}_k{i}", p) for i, p in enumerate(prefixes)] + [(None, None), ("zz_k", None)]
    df = spark.createDataFrame(rows, "row_key string, p long")
    got = [(r["row_key"], r["b"]) for r in df.select("row_key", hex_bucket(F.col("row_key"), n, start, end)
                                                    .alias("b")).collect()]
    want = [(k, 0 if p is None else min(max((p - start) // step, 0), n - 1)) for k, p in rows]
    assert got == want


# Spaces Java counts as whitespace, the three no-break spaces it does not,
# zero-width characters, and ordinary letters and digits.
WHITESPACE_MIX = st.text(alphabet=st.sampled_from(
    list(" \t\n\x0b\x0c\r\x1c\x1f\u1680\u2000\u200a\u2028\u2029\u3000")
    + list("\u00a0\u2007\u202f\u200b\ufeff") + list("a0中")), max_size=6)


@SETTINGS
@given(st.lists(WHITESPACE_MIX, min_size=40, max_size=40))
def test_blank_means_java_whitespace_only(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["s"] for r in df.select("i", blank_to_sentinel(F.col("v")).alias("s")).collect()}
    assert got == {i: ("\\N" if all(java_whitespace(c) for c in v) else v) for i, v in enumerate(values)}


@SETTINGS
@given(st.lists(st.decimals(min_value=-10**12, max_value=10**12, places=6, allow_nan=False, allow_infinity=False),
                min_size=20, max_size=20))
def test_decimal_text_has_no_exponent(spark, numbers):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(numbers)], "i int, d decimal(19,6)")
    got = {r["i"]: r["t"] for r in df.select("i", value_text(F.col("d"), "decimal(19,6)").alias("t")).collect()}
    want = {i: format(d.quantize(decimal.Decimal("0.000001")), "f") for i, d in enumerate(numbers)}
    assert got == want
