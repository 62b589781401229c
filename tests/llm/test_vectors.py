"""Vector jobs against brute force, on made-up vectors."""

import numpy as np
import pytest

from rowtide.llm import top_scores, vector_links
from rowtide.llm.components import component_ids

ODD = [None, [], [0.0] * 8, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]


def near_groups():
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 8))
    vectors = (centres[random.integers(0, 40, 400)] + random.normal(size=(400, 8)) * 0.15).tolist()
    return ODD + vectors + vectors[:30] + [[3 * x for x in vectors[0]], vectors[1][:7] + [0.0], vectors[1][:7]]


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_links_match_brute_force(spark, block_rows):
    vectors = near_groups()
    units = np.zeros((len(vectors), 8))
    for i, v in enumerate(vectors):
        if i >= len(ODD):
            units[i, :len(v)] = np.array(v) / np.linalg.norm(v)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.minimum(component, np.where(linked, component, len(vectors)).min(1))
    rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[8])]
    table = spark.createDataFrame([(i, v, "extra") for i, v in rows], "vec_id long, embedding array<double>, links string")
    got = {r.vec_id: tuple(r)[1:] for r in vector_links.link_vectors(table, block_rows=block_rows).collect()}
    assert got.pop(None) == (0, None, True)
    assert got == {i: (int(linked[i].sum()), int(component[i]), bool(component[i] == i)) for i in range(len(vectors))}
    assert vector_links.link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("shard_rows", [1 << 14, 50])
def test_top_products_match_brute_force(spark, shard_rows):
    random = np.random.default_rng(6)
    vectors = random.integers(-4, 5, (300, 6))  # small numbers, so that many products tie
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), (300, None), (301, [1, None]), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_scores.top_products(table.where("vec_id % 10 = 0"), table, 5, shard_rows=shard_rows)
    want = []
    for i in range(0, 300, 10):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        want += [(i, k + 1, int(j), int(scores[j])) for k, j in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == want
    few = top_scores.top_products(table.where("vec_id = 0"), table.where("vec_id < 3"), 5)
    assert few.count() == 2 and top_scores.top_products(table.limit(0), table.limit(0), 5).count() == 0


def test_components_of_a_long_path(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(2, 1), (1, 2), (7, 7), (None, 3), (60, 4)]
    got = {r.id: r.component_id for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 4: 4, **{k: 4 for k in range(10, 61)}}
