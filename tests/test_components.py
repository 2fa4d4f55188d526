"""Connected components against union-find on small graphs."""

from __future__ import annotations

import random

from lakeload.operators.components import connected_components


def _expected(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


def _got(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    rows = connected_components(df, "a", "b").collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_long_chain(spark):
    chain = [(i, i + 1) for i in range(400)]
    random.Random(3).shuffle(chain)
    assert _got(spark, chain) == _expected(chain)


def test_random_graph_with_odd_links(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    pairs += [(None, 4), (7, None), (9, 9), pairs[0]]
    assert _got(spark, pairs) == _expected(pairs)


def test_no_links(spark):
    assert _got(spark, []) == {}
