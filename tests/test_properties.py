"""Properties: exact number text through JSON parsing, and folds that ignore batch boundaries."""

import json
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.functions.json_text import quote_numbers
from rowtide.operators.cells import cell_mutations, fold_cells
from rowtide.operators.envelope import accepted_changes, decode_changes
from rowtide.plans import cdc
from tests.helpers import tables_dir

NUMBER = st.from_regex(r"-?(0|[1-9][0-9]{0,24})(\.[0-9]{1,12})?([eE][+-]?[0-9]{1,3})?", fullmatch=True)
TEXT = st.text(alphabet=st.sampled_from(list('ab09-+.eE"\\/:,{}[] \t　é中')), max_size=12)
SPACE = st.sampled_from(["", " ", "\n", "  "])


@st.composite
def scalar(draw):
    """A JSON scalar as (literal text, expected text after parsing)."""
    kind = draw(st.sampled_from(["number", "string", "null", "bool"]))
    if kind == "number":
        n = draw(NUMBER)
        return n, n
    if kind == "string":
        s = draw(TEXT)
        return json.dumps(s, ensure_ascii=draw(st.booleans())), s
    if kind == "null":
        return "null", None
    b = draw(st.booleans())
    return ("true", "true") if b else ("false", "false")


@st.composite
def flat_object(draw):
    keys = draw(st.lists(TEXT, min_size=1, max_size=6, unique=True))
    members, expected = [], {}
    for k in keys:
        literal, value = draw(scalar())
        members.append(f"{draw(SPACE)}{json.dumps(k)}{draw(SPACE)}:{draw(SPACE)}{literal}{draw(SPACE)}")
        expected[k] = value
    return "{" + ",".join(members) + "}", expected


@st.composite
def envelope(draw):
    """An envelope with a number-valued position and a flat image."""
    image_text, image = draw(flat_object())
    pos = draw(NUMBER)
    return f'{{"pos":{pos},{draw(SPACE)}"after":{draw(SPACE)}{image_text}}}', pos, image


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(envelope(), min_size=40, max_size=40))
def test_quoted_numbers_parse_to_their_exact_text(spark, cases):
    df = spark.createDataFrame([(i, text) for i, (text, _p, _img) in enumerate(cases)], "i int, text string")
    parsed = df.select("i", F.from_json(quote_numbers(F.col("text")),
                                        "pos string, after map<string,string>").alias("e"))
    got = {r["i"]: (r["e"]["pos"], r["e"]["after"]) for r in parsed.collect()}
    assert got == {i: (pos, image) for i, (_t, pos, image) in enumerate(cases)}


@pytest.fixture(scope="module")
def customer_changes(spark):
    folder = tables_dir("sf0.01")
    if not os.path.isdir(folder):
        pytest.skip("no sf0.01 tables")
    raw = cdc.change_log(spark, folder).where(F.col("topic") == F.lit(cdc.CUSTOMER_TOPIC))
    return accepted_changes(decode_changes(raw, cdc.KEY_FIELDS)).cache()


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(min_value=2, max_value=9), st.integers(min_value=0, max_value=10_000))
def test_fold_ignores_batch_boundaries_and_replays(customer_changes, batches, seed):
    whole = {tuple(r) for r in fold_cells(cell_mutations(customer_changes)).collect()}
    batch = F.pmod(F.xxhash64("offset", "partition", F.lit(seed)), F.lit(batches)).alias("batch_id")
    assigned = customer_changes.select("*", batch)
    replayed = assigned.unionByName(assigned.where(F.pmod(F.col("offset"), F.lit(7)) == F.lit(seed % 7)))
    per_batch = fold_cells(cell_mutations(replayed, keep=["batch_id"]), by=["batch_id"]).drop("batch_id")
    assert {tuple(r) for r in fold_cells(per_batch).collect()} == whole
