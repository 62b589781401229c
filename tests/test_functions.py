"""Column expressions on small hand-made inputs."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.functions.json_text import quote_numbers
from rowtide.functions.keys import hex_bound, hex_bucket, salted_row_key, typed_key
from rowtide.functions.values import blank_to_sentinel, day_string
from rowtide.operators.bulkload import region_split


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_salted_row_key(spark):
    df = one_column(spark, ["1", "1_A", "数据", ""])
    got = [r[0] for r in df.select(salted_row_key(F.col("v"))).collect()]
    assert got == ["c4ca4238_1", "592eccf0_1_A", "0d830788_数据", "d41d8cd9_"]


def test_blank_to_sentinel(spark):
    blanks = [None, "", " ", "\t\n", "　", "\u001f", " "]
    kept = [" ", " a ", "A", "\\N"]
    df = one_column(spark, blanks + kept)
    got = [r[0] for r in df.select(blank_to_sentinel(F.col("v"))).collect()]
    assert got == ["\\N"] * len(blanks) + kept


def test_hex_bucket_edges(spark):
    df = one_column(spark, [None, "19999998_x", "19999999_x", "ffffffff_x", "FFFFFFFF_x", "zz_x"])
    got = [r[0] for r in df.select(hex_bucket(F.col("v"), 10)).collect()]
    assert got == [0, 0, 1, 9, 9, 0]


def test_split_points(spark):
    df = spark.range(1, 10).select((F.col("id") * (2**32 // 10)).alias("v"))
    got = [r[0] for r in df.select(hex_bound(F.col("v"))).collect()]
    assert got == ["19999999", "33333332", "4ccccccb", "66666664", "7ffffffd",
                   "99999996", "b333332f", "ccccccc8", "e6666661"]


def test_region_splits_nest_in_regions(spark):
    keys = ["00000000_a", "1999999f_b", "19999999_c", "33333331_d", "ffffffff_e"]
    df = one_column(spark, keys)
    region, split = region_split(F.col("v"), 10, 20)
    got = [(r[0], r[1]) for r in df.select(region, split).collect()]
    assert got[0] == (0, 0) and got[2] == (1, 0) and got[3] == (1, 19) and got[4] == (9, 19)


def test_typed_key_decimal_plain_and_null_standin(spark):
    df = spark.createDataFrame([(1, "0.0000000100"), (None, "2")], "a bigint, b string") \
        .select("a", F.col("b").cast("decimal(20,10)").alias("b"))
    got = [r[0] for r in df.select(typed_key(df, ["b", "a"])).collect()]
    assert got[0] == "1_0.0000000100"
    assert got[1].startswith("NULL") and got[1].endswith("_2.0000000000") and len(got[1]) == len("NULL") + 40 + len("_2.0000000000")


def test_day_string_ignores_session_zone(spark):
    df = spark.createDataFrame([(1735689599,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert df.select(day_string(F.col("t"))).first()[0] == "2024-12-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


json_scalars = st.one_of(
    st.none(), st.booleans(), st.text(max_size=8),
    st.integers(min_value=-10**25, max_value=10**25),
    st.decimals(allow_nan=False, allow_infinity=False, places=4).map(str),
)
json_objects = st.dictionaries(st.text(max_size=6), json_scalars, max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(json_objects, min_size=1, max_size=8))
def test_quoted_numbers_keep_their_text(spark, objects):
    # Generated objects; numbers are written with their own text (e.g. trailing zeros).
    texts = []
    for obj in objects:
        parts = []
        for k, v in obj.items():
            if isinstance(v, str) and v and (v[0].isdigit() or v[0] == "-") and v.replace(".", "").lstrip("-").isdigit():
                parts.append(f"{json.dumps(k)}:{v}")
            else:
                parts.append(f"{json.dumps(k)}:{json.dumps(v)}")
        texts.append("{" + ",".join(parts) + "}")
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    parsed = df.select(F.from_json(quote_numbers(F.col("v")), "map<string,string>")).collect()
    for text, row in zip(texts, parsed):
        expected = json.loads(text, parse_float=str, parse_int=str)
        expected = {k: (None if v is None else ("true" if v is True else "false" if v is False else v))
                    for k, v in expected.items()}
        assert row[0] == expected


def test_long_string_with_many_escapes(spark):
    value = "\\n\\u00e9" * 20000
    text = '{"A":"' + value + '","B":1.10}'
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(F.from_json(quote_numbers(F.col("v")), "map<string,string>")).first()[0]
    assert got["B"] == "1.10" and got["A"] == json.loads('"' + value + '"')
