"""Groups of mutually reachable vertices on small graphs, compared with following every path."""

import random

import pytest

from starling.operators import reachability
from tests.helpers import rows


def groups(edges):
    nodes = {v for e in edges for v in e}
    near = {v: [b for a, b in edges if a == v] for v in nodes}

    def reached(start):
        seen, todo = {start}, [start]
        while todo:
            for v in near[todo.pop()]:
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        return seen

    reach = {v: reached(v) for v in nodes}
    return {v: min(u for u in reach[v] if v in reach[u]) for v in nodes}


RNG = random.Random(8)
CASES = {
    "example": [(1, 2), (2, 3), (3, 1), (3, 4)],
    "long cycle": [(i, (i + 1) % 150) for i in range(150)],
    "cycles in a row": [(3 * c + i, 3 * c + (i + 1) % 3) for c in range(6) for i in range(3)] + [(3 * c, 3 * c + 4) for c in range(5)],
    "random": [(RNG.randrange(60), RNG.randrange(70)) for _ in range(90)] + [(5, 5), (80, 80)],
}


@pytest.mark.parametrize("name", CASES)
def test_groups_equal_following_every_path(spark, name):
    frame = spark.createDataFrame(CASES[name], "src long, dst long")
    assert dict(rows(reachability.mutually_reachable(frame))) == groups(CASES[name])


def test_vertices_without_edges(spark):
    none = spark.createDataFrame([], "src long, dst long")
    nodes = spark.createDataFrame([(3,), (3,)], "node_id long")
    assert rows(reachability.mutually_reachable(none, nodes)) == [(3, 3)]
