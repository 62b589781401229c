"""Connected components of a link table, by alternating star steps.

Each step turns every node's links into a star around the smallest node it can
see: the large step moves links to larger neighbours, the small step those to
smaller ones.  The links end as one star per component.  The number of rounds
grows with the logarithm of the longest path, and no step gathers a node's
neighbours in one place: minima are aggregated, then joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def component_ids(links: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component: ``id``, ``component_id``.

    ``links`` has integer columns ``a`` and ``b``, in any order and with repeats.  Links with a null end
    or from a node to itself say nothing.  Nodes without links are not returned.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    current = materialize(pairs.distinct(), "links")
    state = _state(current)
    while state[0]:
        both = current.unionByName(current.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = (current.select(F.col("low").alias("node"), F.col("node").alias("high")).join(least, "node")
                 .select(F.col("high").alias("node"), F.col("least").alias("low")).distinct())
        lowest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(lowest, "node").where("low <> least")
                 .select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .unionByName(lowest.select("node", F.col("least").alias("low"))).distinct())
        current = materialize(small, "links")
        state, before = _state(current), state
        if state == before:
            break
    return (current.select(F.col("node").alias("id"), F.col("low").alias("component_id"))
            .unionByName(current.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct()))
