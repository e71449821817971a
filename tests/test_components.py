"""Connected components against a union-find, and the rows that a step handles."""

from __future__ import annotations

import random

import pytest

from ledgerlens.operators.components import _raised, _shortened, components


def plain(edges):
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = top(a), top(b)
            up[max(a, b)] = min(a, b)
    return {(x, top(x)) for x in up if top(x) != x}


RANDOM = random.Random(3)
PATH = RANDOM.sample(range(200), 200)
EDGES = {
    "sparse": [(RANDOM.randrange(300), RANDOM.randrange(300)) for _ in range(250)],
    "path": list(zip(PATH, PATH[1:])),
    "star": [(999, i) for i in range(200)],
    "nulls and loops": [(None, 1), (2, None), (3, 3), (5, 4), (4, 5), (-7, 5)],
}


@pytest.mark.parametrize("name", EDGES)
def test_components_equal_union_find(spark, name):
    edges = EDGES[name]
    assert {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()} == plain(edges)


def test_a_step_does_not_double_its_links(spark):
    links = spark.createDataFrame([(2, 1), (3, 1), (3, 2)], "a long, b long")
    plan = _shortened(links)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan
    assert {tuple(r) for r in _shortened(links).collect()} == {(2, 1), (3, 1)}


@pytest.mark.parametrize("step", [_raised, _shortened])
def test_a_step_joins_once(spark, step):
    links = spark.createDataFrame([(2, 1), (3, 1), (3, 2)], "a long, b long")
    plan = step(links)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join " in line for line in plan.splitlines()) == 1
