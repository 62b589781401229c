"""Periods of equal attributes, against a walk through each row's changes one by one."""

from itertools import groupby

import pytest

from rowtide.operators.cells import DELETE_FLAG
from rowtide.operators.periods import attribute_periods
from rowtide.plans import cdc
from tests.helpers import tables_dir

CELLS = "row_key string, qualifier string, value string, seq string"


def walked(writes, tracked):
    """Expected periods of (row_key, qualifier, value, seq) writes."""
    periods = set()
    for key, own in groupby(sorted(set(writes)), lambda w: w[0]):
        state, states = {}, []
        for seq, change in groupby(sorted(own, key=lambda w: w[3]), lambda w: w[3]):
            state.update({w[1]: w[2] for w in change})
            states.append((seq, (*[state.get(c) for c in tracked], state.get(DELETE_FLAG, "0") == "0")))
        runs = [list(run) for _, run in groupby(states, lambda s: s[1])]
        for run, later in zip(runs, [*runs[1:], None]):
            periods.add((key, run[0][0], later and later[0][0], *run[0][1], len(run)))
    return periods


def collected(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_periods(spark, scale):
    folder = tables_dir(scale)
    writes = [(r["row_key"], r["qualifier"], r["value"], r["seq"]) for r in cdc.customer_cells(spark, folder).collect()]
    periods = cdc.customer_attribute_periods(spark, folder)
    assert periods.columns == ["row_key", "valid_from", "valid_to", "CITY", "VIP_LEVEL", "live", "changes"]
    got = collected(periods)
    assert got == walked(writes, cdc.TRACKED_ATTRIBUTES)
    latest = {p[0]: p[5] for p in got if p[2] is None}
    assert latest == {r["row_key"]: r["live"] for r in cdc.live_wide_rows(spark, folder).select("row_key", "live").collect()}


@pytest.mark.parametrize("characters", [1, 2, 3])
def test_slices_do_not_change_periods(spark, characters):
    """One busy row whose states last across slices, return later, and change at a slice's border."""
    writes = [("a", "CITY", "XYZ"[(i // 7) % 3], f"{i:03}") for i in range(0, 300, 3)]
    writes += [("a", "OTHER", "1", f"{i:03}") for i in range(300, 640, 20)]  # changes that leave the state alone
    writes += [("a", DELETE_FLAG, flag, seq) for flag, seq in (("1", "100"), ("x", "199"), ("0", "200"), ("1", "500"))]
    writes += [("b", DELETE_FLAG, "1", "050"), ("c", "OTHER", "1", "9")]
    cells = spark.createDataFrame(writes[::-1] + writes[:50], CELLS)
    assert collected(attribute_periods(cells, ["CITY", "VIP"], characters)) == walked(writes, ["CITY", "VIP"])


def test_no_changes_no_periods(spark):
    assert attribute_periods(spark.createDataFrame([], CELLS), ["CITY"]).collect() == []
