"""Connected components against a plain search, on graphs made up for these tests."""

import random

import pytest

from slipwise.operators.components import connected_components


def plain_components(edges):
    around = {}
    for a, b in edges:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(around):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += around[node]
    return found


@pytest.mark.parametrize("kind", ["random", "chain", "hub", "loops", "none"])
def test_components_equal_a_plain_search(spark, kind):
    rng = random.Random(8)
    edges = {
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
        "chain": [(i, i + 1) for i in rng.sample(range(60), 60)],
        "hub": [(7, i) for i in range(500)] + [(499, 1000)],
        "loops": [(3, 3), (4, 5), (5, 4), (4, 5), (5, 5)],
        "none": [],
    }[kind]
    table = spark.createDataFrame([*edges, (None, 1), (2, None)], "a long, b long")
    found = [tuple(r) for r in connected_components(table).collect()]
    assert len(found) == len(set(found))
    assert dict(found) == plain_components(edges)
